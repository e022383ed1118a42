"""How far the sources of one language differ in their words, and which words set a source apart.

The counts of terms by source are a sparse matrix per language: most terms stand in few sources. Each
task takes a block of its terms and two blocks of its sources, and marks in a quadtree (k² = 4) which
quadrants hold any count at all. Pairs of sources go down the tree together. Where both quadrants are
empty, all their terms have the same probability, so the quadrant's divergence is one product. Only the
leaves where one of the two holds a count are worked out term by term.

Terms are sorted by the sources that hold them, which gathers the zeros in large quadrants. All
arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.terms import LETTERS, coded_words, slices, text_bytes
from orderlake.operators.topk import top_k_per_group
from orderlake.session import work_folder
from orderlake.sources.tables import read_table

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
BLOCK_TERMS = 4096
BLOCK_SOURCES = 256
LEAF = 8
LEAVES_AT_ONCE = 4096


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of each term and the documents that hold it, and
    per group one row without a term, so that groups of texts without one stay known."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, at = text_bytes(batch.column("text"))
            of, codes, words = coded_words(LETTERS[raw], at)
            groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
            names, numbers = np.unique([f"{g['lang']}\0{g['source']}" for g in groups.to_pylist()], return_inverse=True)
            first = pa.array(np.unique(numbers, return_index=True)[1])
            width = max(len(words), 1)
            cells, n = np.unique(of * width + codes, return_counts=True)
            order = np.argsort(keys := numbers[cells // width] * width + cells % width, kind="stable")
            keys, n = keys[order], n[order]
            start = np.flatnonzero(np.diff(keys, prepend=-1))
            total, held = (np.add.reduceat(x, start) if len(start) else x for x in (n, np.ones_like(n)))
            group = groups.take(first.take(pa.array(keys[start] // width)))
            for rows, terms, sums in ((group, words.cast(pa.string()).take(pa.array(keys[start] % width)), (total, held)),
                                      (groups.take(first), pa.nulls(len(names), pa.string()), (np.zeros(len(names), np.int64),) * 2)):
                yield pa.RecordBatch.from_arrays([*rows.flatten(), terms, *(pa.array(x, pa.int64()) for x in sums)],
                                                 ["lang", "source", "term", "n", "documents"])

    text, *names = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    return documents.select(text, *names).mapInArrow(count, "lang string, source string, term string, n long, documents long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _probability(n: str, total: str) -> F.Column:
    """1 + floor(SCALE * (n + 1) / total), exact for any count."""
    return 1 + F.expr(f"cast({SCALE} as decimal(10, 0)) * cast({n} + 1 as decimal(19, 0)) div cast({total} as decimal(19, 0))")


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def pair_divergences(a: np.ndarray, empty_a: np.ndarray, b: np.ndarray, empty_b: np.ndarray) -> np.ndarray:
    """Divergence of every row of ``a`` from every row of ``b``, summed over the columns.

    The matrices hold probabilities, and 0 where the count is zero; there the probability is the row's
    ``empty_a`` or ``empty_b``.
    """
    rows = LEAF
    while rows < max(len(a), len(b)):
        rows *= 2
    columns = -(-a.shape[1] // rows) * rows
    levels, sides = [], []
    for matrix, empty in ((a, empty_a), (b, empty_b)):
        padded = np.zeros((rows, columns), np.int64)
        padded[: len(matrix), : matrix.shape[1]] = matrix
        sides.append((padded, np.concatenate([empty, np.ones(rows - len(empty), np.int64)])))
        held = [padded.reshape(rows // LEAF, LEAF, columns // LEAF, LEAF).any(axis=(1, 3))]
        while len(held[-1]) > 1:
            held.append(held[-1].reshape(len(held[-1]) // 2, 2, held[-1].shape[1] // 2, 2).any(axis=(1, 3)))
        levels.append(held[::-1])
    total, empty = np.zeros((rows, rows), np.int64), np.zeros((rows, rows), np.int64)
    real = np.clip(a.shape[1] - np.arange(0, columns, LEAF), 0, LEAF)  # columns of each leaf that are not padding
    at = np.stack(np.meshgrid([0], [0], np.arange(levels[0][0].shape[1]), indexing="ij")).reshape(3, -1)
    for depth, (in_a, in_b) in enumerate(zip(*levels)):
        wide = len(levels[0][-1]) >> depth  # leaves along a quadrant's side
        one, two, terms = at
        holds = in_a[one, terms] | in_b[two, terms]
        blank = np.zeros((len(in_a), len(in_a)), np.int64)
        np.add.at(blank, (one[~holds], two[~holds]), np.add.reduceat(real, np.arange(0, len(real), wide))[terms[~holds]])
        empty += np.repeat(np.repeat(blank, wide * LEAF, axis=0), wide * LEAF, axis=1)
        at = at[:, holds]
        if wide > 1:
            at = (2 * at[:, :, None] + np.stack(np.meshgrid([0, 1], [0, 1], [0, 1], indexing="ij")).reshape(3, 1, 8)).reshape(3, -1)
    (p, empty_p), (q, empty_q) = sides
    leaves = [m.reshape(rows // LEAF, LEAF, columns // LEAF, LEAF).swapaxes(1, 2) for m in (p, q)]
    sums = total.reshape(rows // LEAF, LEAF, rows // LEAF, LEAF).swapaxes(1, 2)
    for start in range(0, at.shape[1], LEAVES_AT_ONCE):
        one, two, terms = at[:, start: start + LEAVES_AT_ONCE]
        x, y = leaves[0][one, terms], leaves[1][two, terms]
        x = np.where(x > 0, x, empty_p.reshape(-1, LEAF)[one][:, :, None])
        y = np.where(y > 0, y, empty_q.reshape(-1, LEAF)[two][:, :, None])
        apart = _divergence(x[:, :, None], y[:, None])
        apart *= (np.arange(LEAF) < real[terms][:, None])[:, None, None]
        np.add.at(sums, (one, two), apart.sum(axis=3))
    total = sums.swapaxes(1, 2).reshape(rows, rows) + empty * _divergence(empty_p[:, None], empty_q)
    return total[: len(a), : len(b)]


def _pairs(cells: DataFrame) -> DataFrame:
    """(lang, a, b, value) summed over all blocks, from ``cells`` (lang, i, j, block, number, term, p, width).

    A row without a term gives the probability that its source has for terms it does not hold, and the
    number of terms in the block, whether or not one of these sources holds them.
    """

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("number", "ascending")])
        number, p = rows.column("number").to_numpy(), rows.column("p").to_numpy()
        terms = rows.column("term").combine_chunks().dictionary_encode()
        blank = rows.column("term").is_null().to_numpy()
        numbers, source = np.unique(number, return_inverse=True)
        empty = np.zeros(len(numbers), np.int64)
        empty[source[blank]] = p[blank]
        column = terms.indices.fill_null(0).to_numpy().astype(np.int64)[~blank]  # in the order of the first source that holds a term
        matrix = np.zeros((len(numbers), rows.column("width")[int(blank.argmax())].as_py()), np.int64)
        matrix[source[~blank], column] = p[~blank]
        i, j = rows.column("i")[0].as_py(), rows.column("j")[0].as_py()
        of = [numbers // BLOCK_SOURCES == x for x in (i, j)]
        parts = []
        for one, two in (of, of[::-1])[: 1 + (i != j)]:
            value = pair_divergences(matrix[one], empty[one], matrix[two], empty[two])
            a, b = np.meshgrid(numbers[one], numbers[two], indexing="ij")
            apart = a != b
            parts.append((a[apart], b[apart], value[apart]))
        a, b, value = (np.concatenate(x) for x in zip(*parts))
        lang = pa.array([rows.column("lang")[0].as_py()] * len(a), pa.string())
        return pa.table({"lang": lang, "a": a, "b": b, "value": value})

    return cells.groupBy("lang", "i", "j", "block").applyInArrow(compare, "lang string, a long, b long, value long").groupBy(
        "lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, top_terms: int = TOP_TERMS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, source, part, item, value, rank): per source of a language, how far each other one is from
    it (part ``pair``) and its ``top_terms`` most peculiar terms (part ``term``).

    Terms are runs of letters and of characters beyond ASCII, with A-Z lower-cased. A language keeps
    those in ``least_documents`` of its documents. With N occurrences of its V kept terms, a group gives a
    term that it holds n times p = 1 + floor(10^9 (n + 1) / (N + V)); the language has its own. A term
    adds floor((p - q)² / q): for a pair over all kept terms with q of the other source, for a term with
    q of the language and only if the source uses it more.

    NULL texts, languages and sources count as empty strings, repeated rows as documents of their own.
    Other columns are ignored; an empty table gives no rows, a language without kept terms pairs of value 0.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "source-terms")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored("counts", term_counts(documents))
    terms = stored("terms", counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("n_lang"), F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents).drop("documents"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n_lang").alias("total_lang"))
    kept = counts.join(terms, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored("groups", counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").fillna(0).withColumn("number", number.cast("long")))
    # Both tables of groups are as small as the result's list of pairs, or smaller.
    known = stored("known", kept.join(groups, ["lang", "source"]).withColumn("p", _probability("n", "total + v")))

    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("v") / BLOCK_TERMS)).alias("block")
    widths = terms.join(langs, "lang").groupBy("lang", block).agg(F.count(F.lit(1)).alias("width"))
    sides = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) / BLOCK_SOURCES)
    placed = groups.withColumn("sides", sides)
    empty = placed.join(widths, "lang").select("lang", "number", "sides", "block", F.lit(None).cast("string").alias("term"),
                                               _probability("0L", "total + v").alias("p"), "width")
    cells = known.join(placed.select("lang", "number", "sides"), ["lang", "number"]).select(
        "lang", "number", "sides", block, "term", "p", F.lit(0).cast("long").alias("width")).unionByName(empty)
    own = F.floor(F.col("number") / BLOCK_SOURCES)
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1))).select(
        "lang", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "block", "number", "term", "p", "width")
    names = groups.select("lang", "source", "number")
    pairs = names.withColumnRenamed("number", "a").join(names.select("lang", F.col("source").alias("item"), F.col("number").alias("b")), "lang").where(
        "a <> b").join(_pairs(cells), ["lang", "a", "b"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))
    best = [F.desc("value"), F.asc("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*best)))

    peculiar = known.withColumn("q", _probability("n_lang", "total_lang + v")).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    top = top_k_per_group(peculiar, ["lang", "source"], best, top_terms, ["item"])
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked.withColumn("part", F.lit("pair")).select(columns).unionByName(top.withColumn("part", F.lit("term")).select(columns))


def source_divergence_at(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources of the whole documents table."""
    return source_divergence(read_table(spark, root, "documents"))
