"""Links between near-identical embeddings, found by counting collisions on sorted projections.

Vectors are projected on many random directions. Each one is listed only on the ``LISTS`` directions
along which it reaches furthest, which it nearly always shares with its near copies and hardly ever
with anything else. Every list is sorted by the projected value. Two vectors collide on a direction if
both are listed there and each lies in a window around the other. Pairs with enough collisions are
compared exactly, in double precision.

How many collisions are enough is calibrated, not guessed: pairs at exactly the least cosine are
simulated for the number of dimensions at hand, and the count is the highest one that still finds
``RECALL`` of them. More similar pairs are found more often.

Spark sorts the lists by range, so a long one spans several tasks. It is cut into blocks, and only
blocks whose windows touch are compared. Equal vectors are one row with a count, whatever their number.
Pairs never leave a task: it returns each vector's number of links and the links of a spanning tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.graph import connected_components
from orderlake.operators.joins import left_join
from orderlake.session import work_folder
from orderlake.sources.tables import read_table

LISTS = 6
RECALL = 0.99
SIMULATED = 4000
LIST_ROWS = 512
LEAST_DIRECTIONS, MOST_DIRECTIONS = 32, 4096
BLOCK_ROWS = 2048

DEALT = "label {label}, dim int, list int, value double, id long, copies long, lists array<int>, reach array<float>, vector array<{kind}>"
BLOCKS = "label {label}, dim int, list int, block long, low double, high double, id binary, copies binary, lists binary, reach binary, vector binary"
FOUND = "id long, links long, other long"


@lru_cache(maxsize=8)
def directions(dim: int, count: int) -> np.ndarray:
    """``count`` random unit vectors as columns; the same ones in every task."""
    drawn = np.random.default_rng(dim).standard_normal((dim, count))
    return drawn / np.linalg.norm(drawn, axis=0)


def reached(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists on which each unit vector reaches furthest, in ascending order, and how far it reaches.
    A direction has two lists, one for each way along it."""
    along = vectors @ directions(vectors.shape[1], count)
    both = np.hstack([along, -along])
    lists = np.sort(np.argpartition(-both, LISTS - 1, axis=1)[:, :LISTS], axis=1)
    return lists.astype(np.int32), np.take_along_axis(both, lists, axis=1).astype(np.float32)


def window(dim: int, cosine: float) -> float:
    """How far apart two vectors at this cosine project, but for one case in 10,000."""
    return 4 * ((2 - 2 * cosine) / dim) ** 0.5


def collisions(lists_a: np.ndarray, reach_a: np.ndarray, lists_b: np.ndarray, reach_b: np.ndarray, width: float,
               own: int) -> tuple[np.ndarray, np.ndarray]:
    """Collisions of every a with every b, and whether the first of them is on the list ``own``."""
    counts = np.zeros((len(lists_a), len(lists_b)), np.uint8)
    earlier = np.zeros(counts.shape, bool)
    for one in np.intersect1d(lists_a, lists_b):
        (rows, at), (columns, to) = np.nonzero(lists_a == one), np.nonzero(lists_b == one)
        near = np.abs(reach_a[rows, at][:, None] - reach_b[columns, to]) <= width
        counts[np.ix_(rows, columns)] += near
        if one < own:
            earlier[np.ix_(rows, columns)] |= near
    return counts, ~earlier


@lru_cache(maxsize=64)
def enough_collisions(dim: int, count: int, cosine: float) -> int:
    """The highest number of collisions reached by ``RECALL`` of simulated pairs at this cosine, one at least."""
    draw = np.random.default_rng(dim + 1)
    one, off = draw.standard_normal((2, SIMULATED, dim))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    off -= (off * one).sum(axis=1, keepdims=True) * one
    off /= np.maximum(np.linalg.norm(off, axis=1, keepdims=True), 1e-300)
    (a, reach_a), (b, reach_b) = reached(one, count), reached(cosine * one + (1 - cosine ** 2) ** 0.5 * off, count)
    met = (a[:, :, None] == b[:, None]) & (np.abs(reach_a[:, :, None] - reach_b[:, None]) <= window(dim, cosine))
    shared = np.sort(met.sum(axis=(1, 2)))
    return max(1, int(shared[int(SIMULATED * (1 - RECALL))]))


def unit_rows(flat: np.ndarray, count: int) -> np.ndarray:
    """``count`` vectors of equal length, one after another, scaled to unit length in double precision."""
    rows = flat.astype(np.float64).reshape(count, -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _dealt(classes: DataFrame, count: int, cosine: float, schema: str) -> DataFrame:
    """Each vector on as many of its lists as it takes to meet all that share enough of them."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims).tolist():
                part = batch.filter(pa.array(dims == dim))
                # The first shared list is never among a vector's last ones if more are shared.
                on = LISTS - enough_collisions(dim, count, cosine) + 1
                for start in range(0, part.num_rows, 1000):
                    rows = part.slice(start, 1000)
                    lists, reach = reached(unit_rows(rows.column("vector").flatten().to_numpy(), rows.num_rows), count)
                    taken = rows.take(pa.array(np.repeat(np.arange(rows.num_rows), on)))
                    whole = [pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, LISTS, np.int32)), pa.array(x.ravel()))
                             .take(pa.array(np.repeat(np.arange(len(x)), on))) for x in (lists, reach)]
                    yield pa.RecordBatch.from_arrays(
                        [taken.column("label"), taken.column("dim"), pa.array(lists[:, :on].ravel()), pa.array(reach[:, :on].ravel().astype(np.float64)),
                         taken.column("id"), taken.column("copies"), *whole, taken.column("vector")],
                        ["label", "dim", "list", "value", "id", "copies", "lists", "reach", "vector"])

    return classes.mapInArrow(deal, schema)


def _packed(dealt: DataFrame, schema: str) -> DataFrame:
    """Runs of the sorted lists as one row each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "dim", "list")]
            new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            for start, end in zip([0, *new.tolist()], [*new.tolist(), batch.num_rows]):
                for at in range(start, end, BLOCK_ROWS):
                    rows = batch.slice(at, min(BLOCK_ROWS, end - at))
                    values = rows.column("value")
                    flat = [rows.column("id"), rows.column("copies"), *(rows.column(c).flatten() for c in ("lists", "reach", "vector"))]
                    data = [x.to_numpy().tobytes() for x in flat]
                    yield pa.RecordBatch.from_arrays(
                        [*(rows.column(c).slice(0, 1) for c in ("label", "dim", "list")), pa.array([block]), values.slice(0, 1),
                         values.slice(rows.num_rows - 1), *(pa.array([x], pa.binary()) for x in data)],
                        ["label", "dim", "list", "block", "low", "high", "id", "copies", "lists", "reach", "vector"])
                    block += 1

    order = ["label", "dim", "list", "value", "id"]
    return dealt.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, schema)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links of trees that span a square table of links, as (member, the one it was reached from)."""
    left, links = linked.any(axis=1), []
    while left.any():
        waiting = [int(left.argmax())]
        left[waiting[0]] = False
        while waiting:
            one = waiting.pop()
            near = np.flatnonzero(linked[one] & left)
            left[near] = False
            links.extend((int(x), one) for x in near)
            waiting.extend(near.tolist())
    return links


def _compared(blocks: DataFrame, count: int, cosine: float, kind: str) -> DataFrame:
    """Links between the vectors of block ``a`` and those of block ``b``, or within ``a`` if there is no ``b``."""

    def read(row: dict) -> tuple[np.ndarray, ...]:
        ids, copies = (np.frombuffer(row[c], np.int64) for c in ("id", "copies"))
        lists, reach = np.frombuffer(row["lists"], np.int32).reshape(-1, LISTS), np.frombuffer(row["reach"], np.float32).reshape(-1, LISTS)
        return ids, copies, lists, reach, unit_rows(np.frombuffer(row["vector"], np.dtype(kind.replace("float", "float32"))), len(ids))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1).to_pylist()[0]
                a, b = read(row["a"]), read(row["b"] or row["a"])
                dim = a[4].shape[1]
                counts, first_here = collisions(*a[2:4], *b[2:4], window(dim, cosine), row["a"]["list"])
                linked = (counts >= enough_collisions(dim, count, cosine)) & first_here
                linked[linked] = (a[4] @ b[4].T)[linked] >= cosine
                if row["b"]:
                    ids, links = np.concatenate([a[0], b[0]]), np.concatenate([linked @ b[1], linked.T @ a[1]])
                    square = np.zeros((len(ids), len(ids)), bool)
                    square[: len(a[0]), len(a[0]):], square[len(a[0]):, : len(a[0])] = linked, linked.T
                else:
                    np.fill_diagonal(linked, False)
                    square = linked | linked.T
                    ids, links = a[0], square @ a[1]
                reached_from = ids.copy()
                for member, start in spanning_links(square):
                    reached_from[member] = ids[start]
                kept = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[kept], pa.int64()) for x in (ids, links, reached_from)], ["id", "links", "other"])

    return blocks.select("a", "b").mapInArrow(compare, FOUND)


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label are linked if their cosine is ``cosine`` or more. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the least vec_id reached over links, the vector's own
    included, and ``kept`` marks the one that has it. Rows without a label, and vectors that are NULL,
    empty, all zero or hold a NULL, NaN or infinity, link with nothing; so do vectors of different
    lengths. Rows that repeat a vec_id each count as a vector. Other columns are ignored, and an empty
    table gives no rows.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "near-vectors")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0) & finite
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{kind}>").alias("vector"), "label").select(
        "vec_id", "label", "vector", F.when(sound, F.struct(F.xxhash64("label", "vector"), F.xxhash64("vector", "label"))).alias("mark"))
    classes = stored("classes", rows.where("mark is not null").groupBy("mark").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("dim", F.size("vector")))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    count = LEAST_DIRECTIONS
    while count < MOST_DIRECTIONS and largest * LISTS > 2 * count * LIST_ROWS:
        count *= 2
    types = {"label": vectors.schema["label"].dataType.simpleString(), "kind": kind}
    blocks = stored("blocks", _packed(_dealt(classes.drop("mark"), count, cosine, DEALT.format(**types)), BLOCKS.format(**types)))
    whole = F.struct(*blocks.columns)
    lists = ["label", "dim", "list"]
    long_lists = blocks.groupBy(*lists).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    parts = blocks.join(long_lists, lists).select(*lists, "block", "low", "high", whole.alias("whole"))
    a, b = (parts.select(*lists, *(F.col(c).alias(f"{c}_{side}") for c in ("block", "low", "high")), F.col("whole").alias(side)) for side in "ab")
    reach = F.lit(4.0) * F.sqrt(F.lit(2 - 2 * cosine) / F.col("dim"))
    across = a.join(b, lists).where((F.col("block_a") < F.col("block_b")) & (F.col("low_b") <= F.col("high_a") + reach) &
                                    (F.col("low_a") <= F.col("high_b") + reach))
    within = blocks.select(whole.alias("a"), F.lit(None).cast(blocks.select(whole.alias("b")).schema["b"].dataType).alias("b"))
    found = stored("found", _compared(within, count, cosine, kind).union(_compared(across, count, cosine, kind)))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    edges = found.where("id <> other").select(F.col("id").alias("src"), F.col("other").alias("dst"))
    components = connected_components(spark, edges)
    linked = stored("linked", classes.select("mark", "id", "copies").join(links, "id", "left").join(
        components, F.col("id") == F.col("node"), "left").select(
        F.col("mark").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    joined = left_join(rows.select("vec_id", "mark"), linked, "mark", "class")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_vectors_at(spark: SparkSession, root: str) -> DataFrame:
    """Links of the whole embeddings table at a cosine of 0.93."""
    return near_vectors(read_table(spark, root, "embeddings"))
