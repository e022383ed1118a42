"""Groups of texts linked by a high Jaccard similarity of their word shingles, without losing a link.

Two sets above the threshold share most of their tokens, so if each set's tokens are put in one fixed
order, rare ones first, short prefixes of both already meet. Single tokens only make good index keys
while they are rare. Frequent tokens are therefore indexed in pairs: they fall into classes, and a
prefix is extended until it holds enough tokens *beyond the first of their class* that two similar
sets must share a whole pair in one class (the k-wise signatures of Wang et al., SIGMOD 2016).

What follows keeps large groups of copies cheap:

1. Texts with equal sets become one class, represented by their least doc_id; only these are indexed.
2. Sets that share an index key are compared by bitmaps of token parities. The number of differing bits
   never exceeds the number of differing tokens, so it rules pairs out without error. Within a key a
   search from set to set keeps only the links of a spanning tree, not all pairs.
3. The tree's links are verified on the texts. Where one fails, all pairs of that key that still lie in
   different components are verified, so nothing depends on which tree was found.

Token frequencies are counted over all texts in a table of fixed size. They only set the order and the
classes; any counts give the same links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.ragged import slices_by_bytes
from orderlake.llm.shingles import mixed, shingle_sets
from orderlake.operators.graph import connected_components
from orderlake.session import work_folder
from orderlake.sources.tables import read_table

COUNTERS = 1 << 20
COUNTER_PARTS = 32
SLICE_BYTES = 2 << 20
PAIRED_FROM = 32  # smaller sets index frequent tokens singly as well
BLOCK_MEMBERS = 2048
MAX_BROADCAST_IDS = 1_000_000


def token_counters(documents: DataFrame, width: int, size: int = COUNTERS) -> np.ndarray:
    """In how many texts the tokens of each counter stand, over all texts."""
    step = size // COUNTER_PARTS

    def count(batches):
        total = np.zeros(size, np.uint32)
        for batch in batches:
            texts = batch.column(0)
            for a, b in slices_by_bytes(texts, SLICE_BYTES):
                tokens = np.concatenate(shingle_sets(texts.slice(a, b - a), width))
                total += np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint32)
        if total.any():
            yield pa.RecordBatch.from_arrays([
                pa.array(range(COUNTER_PARTS), pa.int32()),
                pa.array([total[i * step: (i + 1) * step].tobytes() for i in range(COUNTER_PARTS)], pa.binary())], ["part", "counts"])

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(step, np.int64), 0
        for batch in rows:
            part = batch.column(0)[0].as_py()
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    summed = (documents.select("text").mapInArrow(count, "part int, counts binary")
              .groupBy("part").applyInArrow(add, "part int, counts binary"))
    out = np.zeros(size, np.int64)
    for row in summed.toLocalIterator():  # the table has the same size for any input
        out[row["part"] * step: (row["part"] + 1) * step] = np.frombuffer(row["counts"], np.int64)
    return out


def _least_overlap(size: int, percent: int) -> int:
    """Tokens a set of this size shares at least with any set that reaches the similarity."""
    return -(-size * percent // 100)


def index_keys(tokens: np.ndarray, counts: np.ndarray, frequent: float, percent: int, scale: int) -> np.ndarray:
    """Index keys of one set: for sets whose size is about ``2 ** scale``, similar ones share a key."""
    seen = counts[(tokens & np.uint64(len(counts) - 1)).astype(np.int64)]
    seen = np.where(seen > frequent, seen, 0)
    order = np.lexsort((tokens, seen))
    tokens, common = tokens[order], seen[order] > 0
    classes = max(1, (1 << scale) // 32)
    needed = len(tokens) - _least_overlap(len(tokens), percent) + 1
    salt = np.uint64(scale + 1)
    if 1 << scale < PAIRED_FROM or not common[:needed + classes].any():
        return mixed(tokens[:needed] + salt)
    first = np.flatnonzero(common)[0]
    own = (tokens[first:] >> np.uint64(40)) % np.uint64(classes)
    counted = np.ones(len(tokens), np.int64)
    counted[first + np.unique(own, return_index=True)[1]] = 0  # one shared token of a class is no shared pair
    end = int(np.searchsorted(np.cumsum(counted), needed)) + 1
    if end <= first:
        return mixed(tokens[:end] + salt)
    by_class = np.argsort(own[: end - first], kind="stable")
    paired, kind = tokens[first:end][by_class], own[: end - first][by_class]
    keys = [mixed(tokens[:first] + salt)]
    for apart in range(1, len(paired)):
        same = kind[apart:] == kind[:-apart]
        if not same.any():
            break
        keys.append(mixed(mixed(paired[:-apart][same] + salt) * np.uint64(3) + paired[apart:][same]))
    return np.unique(np.concatenate(keys))


def parity_bits(tokens: np.ndarray, scale: int, percent: int) -> bytes:
    """Whether an odd number of tokens falls on each bit. There are eight times as many bits as tokens may
    differ between similar sets, which is enough to tell the others apart."""
    bits = max(512, 1 << (16 * (100 - percent) * (1 << scale) // (100 + percent)).bit_length())
    odd = np.bincount((tokens >> np.uint64(12)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _index(documents: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per text and scale: set size, 128-bit digest of the set, index keys and parity bits."""
    average = counts.mean()
    frequent = average + 6 * average ** 0.5 + 8
    shared = documents.sparkSession.sparkContext.broadcast(counts.astype(np.uint32))

    def index(batches):
        table = shared.value
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for a, b in slices_by_bytes(texts, SLICE_BYTES):
                rows = []
                for doc_id, tokens in zip(ids.slice(a, b - a).to_pylist(), shingle_sets(texts.slice(a, b - a), width)):
                    n = len(tokens)
                    digest = [int(x.view(np.int64)) for x in (tokens.sum(dtype=np.uint64), mixed(tokens ^ np.uint64(n)).sum(dtype=np.uint64))]
                    # A partner may be larger by 1 / similarity and so belong to the next scale.
                    scales = sorted({n.bit_length() - 1, (n * 100 // percent).bit_length() - 1}) if n else [-1]
                    for i, scale in enumerate(scales):
                        rows.append((doc_id, n, *digest, i == 0, scale, [] if not n else index_keys(
                            tokens, table, frequent, percent, scale).view(np.int64), b"" if not n else parity_bits(tokens, scale, percent)))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, INDEX.types)], INDEX.names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        index, "doc_id long, n_shingles long, d1 long, d2 long, main boolean, scale int, keys array<long>, bits binary")


INDEX = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("d1", pa.int64()), ("d2", pa.int64()),
                   ("main", pa.bool_()), ("scale", pa.int32()), ("keys", pa.list_(pa.int64())), ("bits", pa.binary())])


def _near(bits: np.ndarray, sizes: np.ndarray, one: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``others`` may reach the similarity with set ``one``: their bits do not rule it out."""
    differ = np.bitwise_count(bits[others] ^ bits[one]).sum(axis=1, dtype=np.int64)
    return differ * (100 + percent) <= (sizes[others] + sizes[one]) * (100 - percent)


def _members(group: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = group["members"]
    bits = np.frombuffer(b"".join([r["bits"] for r in rows]), np.uint64).reshape(len(rows), -1)
    return np.array([r["doc_id"] for r in rows]), np.array([r["n_shingles"] for r in rows]), bits


def tree_links(group: dict, percent: int) -> list[tuple[int, int]]:
    """Links of trees that span the sets of one key, as far as the bits allow."""
    ids, sizes, bits = _members(group)
    links, left = [], np.arange(len(ids))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = _near(bits, sizes, one, left, percent)
            links.extend((int(ids[one]), int(ids[x])) for x in left[near])
            queue.extend(left[near])
            left = left[~near]
    return links


def cross_links(group: dict, percent: int) -> list[tuple[int, int]]:
    """All pairs of one key in different components that the bits allow."""
    ids, sizes, bits = _members(group)
    component = np.array([r["component"] for r in group["members"]])
    links = []
    for one in range(len(ids) - 1):
        others = one + 1 + np.flatnonzero(component[one + 1:] != component[one])
        links.extend((int(ids[one]), int(ids[x])) for x in others[_near(bits, sizes, one, others, percent)])
    return links


def _group_links(groups: DataFrame, find, percent: int) -> DataFrame:
    """(a, b, key, i, j) with a < b, from rows of (key, i, j, members)."""

    def run(batches):
        for batch in batches:
            for n in range(batch.num_rows):
                group = batch.slice(n, 1).to_pylist()[0]
                links = np.array(find(group, percent), np.int64).reshape(-1, 2)
                where = [pa.array([group[c]] * len(links), t) for c, t in (("key", pa.int64()), ("i", pa.int32()), ("j", pa.int32()))]
                yield pa.RecordBatch.from_arrays([pa.array(links.min(axis=1)), pa.array(links.max(axis=1)), *where], ["a", "b", "key", "i", "j"])

    return groups.mapInArrow(run, "a long, b long, key long, i int, j int").where("a < b")


def _verified(documents: DataFrame, pairs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """``pairs`` (a, b) with ``linked``, from the whole texts of both."""
    spark = documents.sparkSession
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    few = ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS
    documents.select("doc_id", "text").join(F.broadcast(ids) if few else ids, "doc_id").write.parquet(folder)
    texts = spark.read.parquet(folder)
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))

    def verify(batches):
        for batch in batches:
            for a, b in slices_by_bytes(batch.column(2), SLICE_BYTES):
                part = batch.slice(a, b - a)
                linked = []
                for x, y in zip(*(shingle_sets(part.column(i), width) for i in (2, 3))):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long, linked boolean").groupBy("a", "b").agg(
        F.max("linked").alias("linked"))


def similar_texts(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of ``percent``
    or more; ``component_id`` is the least doc_id reached over links, the document's own included. A
    NULL text, or one without words, has no shingles and no links. Rows that share a doc_id count as one
    document with all their texts. Other columns are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "similar-texts")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def kept(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    indexed = kept("index", _index(documents, width, percent, token_counters(documents, width)))
    sets = indexed.where("n_shingles > 0 and doc_id is not null")
    classes = kept("classes", sets.where("main").groupBy("d1", "d2", "n_shingles").agg(F.min("doc_id").alias("first")))
    single = sets.join(classes.withColumnRenamed("first", "doc_id"), ["d1", "d2", "n_shingles", "doc_id"]).dropDuplicates(
        ["doc_id", "d1", "d2", "n_shingles", "scale"])
    # Keys are shuffled once, for counting and for joining. A text has a key once at most, among a hundred or so,
    # so even a key of all texts is a small part of them; its rows are spread by doc_id before they multiply.
    keyed = kept("keys", single.select("doc_id", "scale", F.explode("keys").alias("key"))).where(
        "doc_id is not null and scale is not null and key is not null").repartition("scale", "key")
    # Many keys are shared by the same sets; one of them is enough.
    marks = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"x{i}") for i in range(2)]
    shared = (keyed.groupBy("scale", "key").agg(F.count(F.lit(1)).alias("n"), *marks).where("n > 1")
              .groupBy("n", "x0", "x1").agg(F.min(F.struct("scale", "key")).alias("least")).select("n", "least.*"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = kept("groups", keyed.join(shared, ["scale", "key"]).join(single.select("doc_id", "scale", "n_shingles", "bits"), ["doc_id", "scale"])
                  .withColumn("blocks", F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")).withColumn("own", own)
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("key", "doc_id", "n_shingles", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def groups(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("key", "i", "j").agg(F.collect_list(F.struct("doc_id", "n_shingles", "bits", *columns)).alias("members"))

    found = kept("found", _group_links(groups(placed), tree_links, percent))
    checked = kept("checked", _verified(documents, found.select("a", "b").distinct(), width, percent, f"{folder}/texts"))
    links = checked.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    labels = kept("labels", connected_components(spark, links))
    failed = kept("failed", found.join(checked.where("not linked"), ["a", "b"]).select("key", "i", "j").distinct())
    if not failed.isEmpty():
        open_rows = placed.join(failed, ["key", "i", "j"]).join(labels, F.col("doc_id") == F.col("node"), "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        more = _group_links(groups(open_rows, "component"), cross_links, percent).select("a", "b").distinct()
        more = kept("more", more.join(checked, ["a", "b"], "left_anti"))
        if not more.isEmpty():
            late = kept("late", _verified(documents, more, width, percent, f"{folder}/more-texts")).where("linked")
            if not late.isEmpty():
                links = links.union(late.select("a", "b"))
                labels = kept("all-labels", connected_components(spark, links))
    joined = kept("components", classes.join(labels, F.col("first") == F.col("node"), "left").select(
        "d1", "d2", "n_shingles", F.coalesce("component", "first").alias("component_id")))
    return indexed.where("main").select("doc_id", "n_shingles", "d1", "d2").join(joined, ["d1", "d2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_identical_texts_at(spark: SparkSession, root: str) -> DataFrame:
    """Components of the documents table at a similarity of 0.9 over three-word shingles."""
    return similar_texts(read_table(spark, root, "documents"), width=3, percent=90)
