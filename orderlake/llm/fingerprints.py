"""Fingerprints of texts as sums over their paragraphs, so that edits are sums too.

Every paragraph (line) hashes to a wide vector; a text's fingerprint is the sum of its
paragraphs' vectors, each component modulo a power of two. Texts with the same paragraphs in any
order have equal fingerprints, and putting in or taking out a paragraph adds or subtracts its
vector (``add_vectors``, ``subtract_vectors``) without reading the rest of the text.

A vector has three parts: the number of paragraphs, four 32-bit hashes of them that make equality
hard to meet by chance, and the number of word runs with 64 single hash bits of each.
Every word begins a run of up to three words of its paragraph. Summed, the bits count how many runs
have each of them set, and the angle between two texts' bit counts estimates how much of their runs
they share (``likeness``), also where an edit goes through the middle of a long paragraph.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import read_table

WIDE = 4
BITS = 64
# Components: the number of paragraphs, the wide hashes, the number of word runs, the bit counts.
HEAD = 2 + WIDE
MODULUS = 1 << 32

RUN_WORDS = 3
# Words of alphabets with spaces are cut after 16 characters, so that a long unbroken text has parts as
# well. Any other sign stands alone, which suits scripts written without spaces.
WORD = r"[!-\u0dff\u1e00-\u1fff\uac00-\ud7a3]{1,16}+|\S"

# Eight bit counts are summed at once in the bytes of a long; up to 127, its sign stays clear.
BYTES = 0x0101010101010101
SUMMED_AT_ONCE = 127

ROWS_PER_BLOCK = 1000
BLOCKS_PER_PARTITION = 16


def _reduced(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.pmod(x, F.lit(MODULUS)))


def _run_hashes(paragraph: Column) -> Column:
    """One hash for every word of a paragraph and the words that follow it in its run."""
    words = F.array(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0)))
    return F.flatten(F.transform(words, lambda made_once: F.transform(made_once, lambda word, at: F.xxhash64(
        word, *(F.get(made_once, at + k) for k in range(1, RUN_WORDS))))))


def _summed_bits(numbers: Column, shift: int, mask: int, part: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum over an array of what is left of each number's ``part`` after the shift and under the mask."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + F.shiftrightunsigned(part(x), shift).bitwiseAND(F.lit(mask)))


def _bit_counts(hashes: Column) -> Column:
    """How many of the hashes have each of their ``BITS`` bits set."""
    slices = F.transform(F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(SUMMED_AT_ONCE)),
                         lambda first: F.slice(hashes, first, SUMMED_AT_ONCE))
    sums = F.array(F.transform(slices, lambda some: F.array(*(_summed_bits(some, i, BYTES) for i in range(8)))))
    return F.flatten(F.transform(sums, lambda made_once: F.array(*(
        _summed_bits(made_once, 8 * byte, 255, lambda eight, i=i: F.get(eight, F.lit(i))) for byte in range(8) for i in range(8)))))


def fingerprint_vector(text: Column) -> Column:
    """The summed vector of a text, an array of ``HEAD`` + ``BITS`` longs.

    NULL counts as empty, and an empty text is one empty paragraph.
    """
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    zero = F.lit(0).cast("long")

    def wide(seed: int) -> Column:
        return F.aggregate(paragraphs, zero, lambda total, p: total + F.pmod(F.xxhash64(p, F.lit(seed)), F.lit(MODULUS)))

    hashes = F.array(F.flatten(F.transform(paragraphs, _run_hashes)))
    runs = F.flatten(F.transform(hashes, lambda made_once: F.concat(F.array(F.size(made_once).cast("long")), _bit_counts(made_once))))
    return _reduced(F.concat(F.array(F.size(paragraphs).cast("long"), *map(wide, range(WIDE))), runs))


def add_vectors(vector: Column, other: Column) -> Column:
    """The vector of both texts' paragraphs together."""
    return _reduced(F.zip_with(vector, other, lambda a, b: a + b))


def subtract_vectors(vector: Column, other: Column) -> Column:
    """The vector left when the other text's paragraphs are taken out."""
    return _reduced(F.zip_with(vector, other, lambda a, b: a - b))


def fingerprint_text(vector: Column) -> Column:
    """A vector as hexadecimal text of fixed width."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def _signs(vector: Column) -> Column:
    """Twice each bit's count less the number of word runs: random signs, summed."""
    centred = F.lit(MODULUS // 2)
    return F.transform(F.slice(vector, HEAD + 1, BITS), lambda count: F.pmod(
        2 * count - F.get(vector, F.lit(HEAD - 1)) + centred, F.lit(MODULUS)) - centred)


def likeness(vector: Column, other: Column) -> Column:
    """Estimated cosine between two texts' word runs, 0 to 1; exactly 1 for equal vectors."""

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda t, x: t + x)

    a, b = _signs(vector), _signs(other)
    length = F.sqrt(product(a, a) * product(b, b))
    return (F.when(vector == other, 1.0).when(length == 0, 0.0)
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(a, b) / length))))


def with_next(documents: DataFrame, columns: list[str], rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Every document with ``next_<column>`` from the document of the next lower doc_id; the lowest
    one gets them from the highest.

    Documents are dealt into blocks of neighbouring ids, and a copy of each block's first document
    goes to the end of the block before it, so a window within the blocks sees every neighbour. Rows
    without a doc_id come last; rows that share one follow each other in the order of ``columns``.
    """
    spark = documents.sparkSession
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).cast("long")
    keyed = documents.withColumn("_key", key).withColumn("_at", F.col("_key").cast("double"))
    most = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(1, min(most, keyed.count() // rows_per_block))
    shares = [i / wanted for i in range(1, wanted)]
    cuts = keyed.select("_at").approxQuantile("_at", shares, 0.2 / wanted) if shares else []
    splits = [float("-inf"), *sorted({c for c in cuts if c > -2.0 ** 63}), float("inf")]
    if len(splits) > 2:
        blocked = Bucketizer(splits=splits, inputCol="_at", outputCol="_block").transform(keyed)
    else:
        blocked = keyed.withColumn("_block", F.lit(0.0))
    blocked = blocked.drop("_at")
    heads = blocked.groupBy("_block").agg(F.max("_key").alias("_key"))
    every = Window.orderBy("_block")  # one small row per block, a bounded number of blocks
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sent = heads.select("_key", F.coalesce(F.lead("_block").over(every), F.first("_block").over(whole)).alias("_to"))
    copies = (blocked.join(F.broadcast(sent), "_key").withColumn("_block", F.col("_to")).drop("_to")
              .withColumn("_copy", F.lit(True)))
    below = Window.partitionBy("_block").orderBy("_copy", F.desc("_key"), *columns)
    both = blocked.withColumn("_copy", F.lit(False)).unionByName(copies)
    return (both.select("*", *(F.lead(c).over(below).alias(f"next_{c}") for c in columns))
            .where(~F.col("_copy")).drop("_key", "_block", "_copy"))


def edit_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of all documents (doc_id, text) before and after an edit.

    The edit replaces the last half of a text's characters by as many from the start of the next
    document, by descending doc_id. Columns: doc_id, n_chars, the edited text's SHA-256, both
    fingerprints, and the likeness of the text's own fingerprint to the edited one and to the next
    document's. A NULL text counts as empty. Repeated rows are all kept; a single document is its
    own neighbour; an empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("vector", fingerprint_vector(F.col("text"))), ["text", "vector"])
    n_chars = F.length("text")
    moved = F.floor(n_chars / 2).cast("int")
    edited = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), "vector", "next_vector", F.concat(
        F.substring(F.col("text"), F.lit(1), n_chars - moved), F.substring(F.col("next_text"), F.lit(1), moved)).alias("edited"))
    both = edited.withColumn("edited_vector", fingerprint_vector(F.col("edited")))
    return both.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       fingerprint_text(F.col("vector")).alias("fingerprint"),
                       fingerprint_text(F.col("edited_vector")).alias("edited_fingerprint"),
                       likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
                       likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))


def edit_fingerprints_at(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the documents table before and after the edit."""
    return edit_fingerprints(read_table(spark, root, "documents"))
