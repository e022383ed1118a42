"""How text filters overlap: what each one removes first, again, or alone, in every order of applying them.

The words of all documents become a sparse document-term matrix in shards of compressed rows. A shard
codes the words of its documents by their places in its vocabulary, and gives each of these words its
global number. The number is a 64-bit hash, so all tasks agree on it and no word is ever shuffled. A
row's sum is the number of words of a document, its stored entries are the distinct ones. Entries are
told apart by the words themselves; if two words had one number, no count would change.

Five filters judge a document:

* A: under 50 words
* B: fewer than 65 distinct words for every 100 words
* C: more than 5 of every 100 characters are A-Z
* D: holds one of ``#$%&*|``
* E: its text is also that of a smaller doc_id

From how many documents pass each of the 32 sets of filters, every figure of all 120 orders follows by
subtraction.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.terms import coded_words, slices, text_bytes
from orderlake.operators.joins import left_join
from orderlake.session import work_folder
from orderlake.sources.tables import read_table

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
COPY = 1 << FILTERS.index("E")
MARKS = b"#$%&*|"

ROW = "doc_id long, part string, text1 long, text2 long, capitals long, characters long, marked boolean"
SHARD = f"rows array<struct<{ROW}>>, starts array<int>, places array<int>, counts array<int>, words array<string>"



def _steps() -> str:
    """Every step of every order as JSON: its filter's number and bit, and the bits of those before it."""
    bits = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    return json.dumps([{"filter_order": "".join(order), "step": i + 1, "number": FILTERS.index(letter), "bit": bits[letter],
                        "before": sum(bits[x] for x in order[:i])} for order in permutations(FILTERS) for i, letter in enumerate(order)])


def _per_text(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many of the bytes of each text are ``found``."""
    upto = np.concatenate([[0], np.cumsum(found)])
    return upto[at[1:]] - upto[at[:-1]]


def term_matrix(documents: DataFrame) -> DataFrame:
    """The document-term matrix of ``documents`` (doc_id, part, text1, text2, text), one row per shard.

    ``rows`` describes the shard's documents. The entries of the one at position i go from ``starts[i]``
    up to ``starts[i + 1]``: how often (``counts``) it holds the word at a place (``places``) of the
    shard's ``words``, whose global numbers are ``terms``.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, at = text_bytes(batch.column("text"))
            capitals, characters = _per_text((raw >= 0x41) & (raw <= 0x5A), at), _per_text(raw & 0xC0 != 0x80, at)
            marks = _per_text(np.isin(raw, np.frombuffer(MARKS, np.uint8)), at)
            of, codes, words = coded_words(raw, at)
            width = max(len(words), 1)
            cells, counts = np.unique(of * width + codes, return_counts=True)
            starts = np.searchsorted(cells, np.arange(batch.num_rows + 1) * width)
            rows = pa.StructArray.from_arrays([*(batch.column(c) for c in ("doc_id", "part", "text1", "text2")), pa.array(capitals, pa.int64()),
                                               pa.array(characters, pa.int64()), pa.array(marks > 0)],
                                              ["doc_id", "part", "text1", "text2", "capitals", "characters", "marked"])
            lists = [rows, pa.array(starts, pa.int32()), pa.array(cells % width, pa.int32()), pa.array(counts, pa.int32()), words.cast(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
                                             ["rows", "starts", "places", "counts", "words"])

    return documents.mapInArrow(build, SHARD).withColumn("terms", F.transform("words", lambda word: F.xxhash64(word)))


def dictionary(matrix: DataFrame) -> DataFrame:
    """(term, word) for every word of the matrix."""
    return matrix.select(F.inline(F.arrays_zip("terms", "words"))).toDF("term", "word").distinct()


def row_sums(matrix: DataFrame) -> DataFrame:
    """One row per document of the matrix, with ``n_words`` (its sum) and ``n_distinct`` (its entries)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1)
                starts = row.column("starts").flatten().to_numpy()
                upto = np.concatenate([[0], np.cumsum(row.column("counts").flatten().to_numpy(), dtype=np.int64)])
                rows = row.column("rows").flatten()
                yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(np.diff(upto[starts])), pa.array(np.diff(starts).astype(np.int64))],
                                                 [*(f.name for f in rows.type), "n_words", "n_distinct"])

    return matrix.select("rows", "starts", "counts").mapInArrow(measure, f"{ROW}, n_words long, n_distinct long")


def _passing(judged: DataFrame) -> DataFrame:
    """Per part, for each of the 32 sets of filters in turn, the documents that pass all of them: any, good and toxic ones.

    ``judged`` holds a bit for each filter from A to D that a document fails. Of equal texts, the row
    that comes first passes E: it is found by an aggregate, so copies never meet in one task.
    """
    kinds = ["part", "fails", "good", "toxic"]
    count = F.count(F.lit(1)).alias("n")
    first = judged.groupBy("text1", "text2").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(2 ** 63 - 1)), *kinds)).alias("first"))
    firsts = first.select("first.*").groupBy(*kinds).agg(count)
    copies = judged.groupBy(*kinds).agg(count).unionByName(firsts.withColumn("n", -F.col("n"))).withColumn("fails", F.col("fails") + COPY)
    sets = copies.unionByName(firsts).withColumn("passed", F.explode(F.sequence(F.lit(0), F.lit(ALL)))).groupBy("part", "passed").agg(
        *(F.sum(F.when(F.col("fails").bitwiseAND(F.col("passed")) == 0, F.col("n") * weight).otherwise(0)).alias(name)
          for name, weight in (("all", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic")))))
    return sets.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("passed", "all", "good", "toxic"))).alias("passing"))


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, per part of ``documents``.

    ``documents`` has (doc_id, text, source), ``labels`` (doc_id, quality, toxic). A part is a source; a
    NULL source is the empty string and a NULL text an empty text. Of rows with equal texts and the
    same least doc_id one passes E. Of several labels of a document, any with quality 1 makes it good and
    any with toxic 1 toxic. Other columns are ignored; an empty table gives no rows.

    Returns part, filter_order, step, and counts of documents: ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing the step's filter, but removed earlier), ``unique_fails`` (failing no
    other filter), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, what the filter
    removes over all orders together.
    """
    folder = work_folder(documents.sparkSession, "filter-audit")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    prepared = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                                F.xxhash64(text).alias("text1"), F.xxhash64(F.lit(1), text).alias("text2"), text.alias("text"))
    term_matrix(prepared).write.parquet(f"{folder}/matrix")
    measured = row_sums(documents.sparkSession.read.parquet(f"{folder}/matrix"))
    failed = [F.col("n_words") < 50, 100 * F.col("n_distinct") < 65 * F.col("n_words"),
              100 * F.col("capitals") > 5 * F.col("characters"), F.col("marked")]
    fails = sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(failed)), F.lit(0))
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("labelled")).agg(
        *(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    judged = left_join(measured.select("doc_id", "part", "text1", "text2", fails.alias("fails")), marks, "doc_id", "labelled").fillna(
        0, ["good", "toxic"])
    judged.write.parquet(f"{folder}/judged")
    parts = _passing(documents.sparkSession.read.parquet(f"{folder}/judged"))

    def passing(bits: int | Column, which: str = "all") -> Column:
        return F.get("passing", bits if isinstance(bits, Column) else F.lit(bits))[which]

    def removed_in_all_orders(bit: int) -> Column:
        others = [bits for bits in range(ALL + 1) if not bits & bit]
        ways = {bits: factorial(bits.bit_count()) * factorial(len(FILTERS) - 1 - bits.bit_count()) for bits in others}
        return sum((ways[bits] * (passing(bits) - passing(bits | bit)) for bits in others), F.lit(0))

    bit, before = F.col("bit"), F.col("before")
    removed = passing(before) - passing(before + bit)
    steps = F.from_json(F.lit(_steps()), "array<struct<filter_order string, step int, number int, bit int, before int>>")
    return (parts.withColumn("shapley", F.array(*(removed_in_all_orders(1 << i) for i in range(len(FILTERS)))))
            .select("part", "passing", "shapley", F.inline(steps)).select(
                "part", "filter_order", "step", passing(before + bit).alias("kept"), removed.alias("removed"),
                (passing(0) - passing(bit) - removed).alias("redundant"), (passing(ALL - bit) - passing(ALL)).alias("unique_fails"),
                *((passing(before, kind) - passing(before + bit, kind)).alias(f"{kind}_lost") for kind in ("good", "toxic")),
                F.get("shapley", F.col("number")).alias("shapley")))


def filter_interactions_at(spark: SparkSession, root: str) -> DataFrame:
    """Interaction of the five filters over the whole documents table."""
    return filter_interactions(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
