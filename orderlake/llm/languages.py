"""Language of whole texts from filters that name the languages of every letter trigram.

Each slot of a Bloom filter holds one bit per language, so a trigram's few slots, combined by
AND, give all languages that know it at once. A text's trigrams are counted per language, the
counts are corrected for the share of foreign trigrams that each language's bits let through, and
the language knowing the largest share of the text wins.

A trigram belongs to a language if it is about as usual there as where it is most usual, so stray
foreign passages and wrong labels do not blur the filters. Filters have a fixed size, whatever the
texts; they are all that is gathered and sent to the tasks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.ragged import slices_by_bytes
from orderlake.sources.tables import read_table

SLOTS = 1 << 18
HASHES = 3
MAX_LEARNING_DOCUMENTS = 50_000
LEAST_SHARE = 0.25
SLICE_BYTES = 1 << 18
UNKNOWN = "und"

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One trigram per letter (the letter between its neighbours, anything else read as a space),
    and the index of the text it comes from."""
    joined = [t.lower() + " " for t in texts]
    points = np.frombuffer(" ".join(["", *joined]).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[points]
    points = np.where(letter, points, 32)
    middle = np.flatnonzero(letter)
    ends = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)) + 1)
    grams = points[middle - 1] << 42 | points[middle] << 21 | points[middle + 1]
    return grams, np.searchsorted(ends, middle, side="left")


def _slots(grams: np.ndarray, hashes: int, slots: int) -> np.ndarray:
    mixed = (grams.astype(np.uint64) ^ (grams.astype(np.uint64) >> np.uint64(23)))[:, None] * _MULTIPLIERS[:hashes]
    return ((mixed >> np.uint64(33)) % np.uint64(slots)).astype(np.int64)


class LanguageFilters:
    """Bit-sliced Bloom filters: ``bits[slot, word]`` has bit ``i % 64`` of word ``i // 64`` for language i."""

    def __init__(self, languages: list[str], bits: np.ndarray, hashes: int = HASHES):
        self.languages, self.bits, self.hashes = languages, bits, hashes
        filled = np.array([self._has(bits, i).mean() for i in range(len(languages))])
        self.passed = np.minimum(filled ** hashes, 0.999)  # share of unknown trigrams let through

    @staticmethod
    def _has(words: np.ndarray, language: int) -> np.ndarray:
        return (words[:, language // 64] >> np.uint64(language % 64)) & np.uint64(1)

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Corrected share of each text's trigrams known to each language, and the number of trigrams."""
        grams, owner = trigrams(texts)
        slots = _slots(grams, self.hashes, len(self.bits))
        words = self.bits[slots[:, 0]]
        for i in range(1, self.hashes):
            words = words & self.bits[slots[:, i]]
        total = np.bincount(owner, minlength=len(texts))
        known = np.stack([np.bincount(owner, self._has(words, i), len(texts)) for i in range(len(self.languages))], axis=1)
        share = known / np.maximum(total, 1)[:, None]
        return np.clip((share - self.passed) / (1 - self.passed), 0, 1), total


def learning_shares(counts: dict[str, int], most: int) -> dict[str, float]:
    """Share of each language's documents to learn from: ``most`` documents divided evenly among the
    languages, where what a rare language leaves over goes to the others."""
    shares = {}
    for i, (name, n) in enumerate(sorted(counts.items(), key=lambda x: (x[1], x[0]))):
        taken = min(n, max(1, most // (len(counts) - i)))
        shares[name], most = taken / n, most - taken
    return shares


def learn_filters(labelled: DataFrame, slots: int = SLOTS, hashes: int = HASHES, least_share: float = LEAST_SHARE,
                  max_documents: int = MAX_LEARNING_DOCUMENTS) -> LanguageFilters:
    """Filters from documents (text, lang), about ``max_documents`` of them, chosen by a hash of the text
    and divided among the languages, so that rare ones are learned from tables of any size.

    Rows without text or language teach nothing. A trigram joins every language where its rate is at
    least ``least_share`` of its highest rate in any language.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    shares = learning_shares({r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}, max_documents)
    chosen = usable
    if any(share < 1 for share in shares.values()):
        limits = F.create_map(*(F.lit(x) for name, share in shares.items() for x in (name, int(share * (1 << 40)))))
        chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < limits[F.col("lang")])

    def count(batches):
        for batch in batches:
            texts, langs = batch.column(0), batch.column(1).dictionary_encode()
            names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
            for a, b in slices_by_bytes(texts, SLICE_BYTES):
                grams, owner = trigrams(texts.slice(a, b - a).to_pylist())
                for code in np.unique(codes[a:b]):
                    found, n = np.unique(grams[codes[a:b][owner] == code], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([names[code]] * len(found), pa.string()), pa.array(found),
                                                      pa.array(n)], ["lang", "gram", "n"])

    counted = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    words = max(1, -(-len(languages) // 64))
    if not languages:
        return LanguageFilters([], np.zeros((1, 1), np.uint64), hashes)
    places = {name: (i, 1.0 / totals[name]) for i, name in enumerate(languages)}
    known = labelled.sparkSession.createDataFrame([(n, i, r) for n, (i, r) in places.items()], "lang string, place int, unit double")
    rates = counted.join(F.broadcast(known), "lang").select("gram", "place", (F.col("n") * F.col("unit")).alias("rate"))
    highest = rates.groupBy("gram").agg(F.max("rate").alias("top"), F.collect_list(F.struct("place", "rate")).alias("all"))
    members = highest.select("gram", F.explode(F.filter("all", lambda x: x["rate"] >= F.col("top") * least_share)).alias("m"))

    def place(batches):
        for batch in batches:
            grams, places_ = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            at = _slots(grams, hashes, slots)
            bit = np.left_shift(np.uint64(1), (places_ % 64).astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at.ravel()), pa.array(np.repeat(places_ // 64, hashes).astype(np.int32)),
                                              pa.array(np.repeat(bit, hashes))], ["slot", "word", "bits"])

    set_bits = (members.select("gram", F.col("m.place").alias("place")).mapInArrow(place, "slot long, word int, bits long")
                .groupBy("slot", "word").agg(F.bit_or("bits").alias("bits")).toPandas())
    bits = np.zeros((slots, words), np.uint64)
    bits[set_bits["slot"], set_bits["word"]] = set_bits["bits"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilters(languages, bits, hashes)


def with_language(documents: DataFrame, filters: LanguageFilters, language: str = "lang_pred",
                  score: str = "score") -> DataFrame:
    """``documents`` with the columns ``language`` and ``score``, from nothing but the text.

    A NULL text or one without a letter is ``und`` with score 0; otherwise the language knowing the
    largest share of the trigrams is named, the first by name on a tie, with that share as score.
    Other columns and repeated rows pass unchanged; columns of these two names are replaced.
    """
    kept = documents.drop(language, score)
    at = kept.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast((filters.languages, filters.bits, filters.hashes))

    def decide(batches):
        own = LanguageFilters(*shared.value)
        for batch in batches:
            texts = batch.column(at)
            for a, b in slices_by_bytes(texts, SLICE_BYTES):
                found, total = own.shares(texts.slice(a, b - a).fill_null("").to_pylist()) if own.languages else (
                    np.zeros((b - a, 1)), np.zeros(b - a))
                best = found.argmax(axis=1)
                names = [own.languages[i] if n else UNKNOWN for i, n in zip(best, total)]
                scores = np.where(total > 0, found[np.arange(b - a), best], 0.0)
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)],
                                                 [*part.schema.names, language, score])

    schema = T.StructType([*kept.schema.fields, T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())])
    return kept.mapInArrow(decide, schema)


def held_out() -> Column:
    """The third of all documents that languages are never learned from, fixed by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages_at(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of the documents table, learned from the two thirds not held out."""
    documents = read_table(spark, root, "documents")
    filters = learn_filters(documents.where(~held_out()))
    return with_language(documents.select("doc_id", "text", held_out().alias("held_out")), filters).select(
        "doc_id", "held_out", "lang_pred", "score")
