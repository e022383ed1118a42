"""A compact store of token ids: prefix-coded blocks in document order, readable block by block.

``write_tokens`` makes two folders below the one it is given:

* ``codebook``: (token_id, n_bits), the canonical code's lengths, from counts over all documents;
* ``blocks``: one row per block of whole documents in ascending doc_id order, with the ids' bits,
  the checkpoints inside them, and each document's id and length. ``part`` and ``before`` (tokens of
  the same part in earlier blocks) give every block its place in the whole sequence.

Both are Parquet, so the store lives wherever Spark writes, and a lost executor costs the blocks
of its tasks. Documents are dealt out by ranges of doc_id; nothing but the codebook and one total
per part is gathered anywhere.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.prefix_codes import MAX_BITS, PrefixCode, code_lengths
from orderlake.llm.ragged import offsets_of, slices_by_bytes, slices_by_size
from orderlake.llm.wordpieces import word_encoder
from orderlake.session import work_folder
from orderlake.sources.tables import read_table

BLOCK_TOKENS = 1 << 16
SLICE_BYTES = 4 << 20
SLICE_TOKENS = 1 << 20
END_ID = 1

# Where a block stands, and which documents it holds.
PLACE = "part int, block int, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>"
ID_BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
                             ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                             ("doc_tokens", pa.list_(pa.int64())), ("ids", pa.binary())])


@lru_cache(maxsize=2)
def _prefix_code(lengths: bytes) -> PrefixCode:
    return PrefixCode(np.frombuffer(lengths, np.uint8))


def _id_blocks(documents: DataFrame, tokenizer_path: str, end_id: int, block_tokens: int) -> DataFrame:
    """Blocks of whole documents in doc_id order with their plain ids, little-endian, as ``ids``."""

    def encode(batches):
        encoder = word_encoder(tokenizer_path)
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            for a, b in slices_by_bytes(texts, SLICE_BYTES):
                flat, own = encoder.ids(texts.slice(a, b - a))
                ids = np.insert(flat, np.cumsum(own), end_id).astype("<u4")
                ends = offsets_of(own + 1)
                first = 0
                rows = []
                while first < b - a:
                    last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_tokens, side="right")) - 1)
                    n = int(ends[last] - ends[first])
                    rows.append({"part": part, "block": block, "before": before, "n_tokens": n,
                                 "doc_ids": doc_ids.slice(a + first, last - first).to_pylist(),
                                 "doc_tokens": (own[first:last] + 1).tolist(),
                                 "ids": ids[ends[first]: ends[last]].tobytes()})
                    block, before, first = block + 1, before + n, last
                yield pa.RecordBatch.from_pylist(rows, schema=ID_BLOCK_SCHEMA)

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text"))
    return ordered.mapInArrow(encode, f"{PLACE}, ids binary")


def token_frequencies(id_blocks: DataFrame) -> DataFrame:
    """(token_id, n) over all blocks of plain ids."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                seen = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                seen[: len(total)] += total
                total = seen
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found], pa.int64())], ["token_id", "n"])

    return id_blocks.select("ids").mapInArrow(count, "token_id int, n long").groupBy("token_id").agg(F.sum("n").alias("n"))


def write_tokens(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID,
                 max_bits: int = MAX_BITS, block_tokens: int = BLOCK_TOKENS) -> None:
    """Store the ids of every document's whole text, each followed by ``end_id``.

    Texts are encoded once: their plain ids go to the shared working folder, from where they are
    counted and then packed. A NULL text is stored as an empty one (``end_id`` alone). Repeated
    doc_ids stay separate documents next to each other. An empty table gives an empty store.
    """
    spark = documents.sparkSession
    plain = work_folder(spark, "token-ids")
    _id_blocks(documents, tokenizer_path, end_id, block_tokens).write.parquet(plain)
    id_blocks = spark.read.parquet(plain)
    found = token_frequencies(id_blocks).toPandas()  # one row per vocabulary entry at most
    counts = np.zeros(int(found["token_id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["token_id"].to_numpy(np.int64)] = found["n"]
    lengths = code_lengths(counts, max_bits)
    spark.createDataFrame([(i, int(lengths[i])) for i in np.flatnonzero(lengths).tolist()],
                          "token_id int, n_bits int").coalesce(1).write.parquet(f"{folder}/codebook")
    table = lengths.tobytes()

    def pack(batches):
        code = _prefix_code(table)
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1)
                bits, marks = code.encode(np.frombuffer(block.column("ids")[0].as_buffer(), "<u4"))
                yield pa.RecordBatch.from_arrays(
                    [*block.columns[:-1], pa.array([marks], pa.list_(pa.int64())), pa.array([bits], pa.binary())],
                    [*block.schema.names[:-1], "checkpoints", "bits"])

    id_blocks.mapInArrow(pack, f"{PLACE}, checkpoints array<long>, bits binary").write.parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per stored document.

    ``start`` counts the ids of all documents before it, ``ids`` holds the document's ids as
    little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{folder}/codebook").toPandas()
    lengths = np.zeros(int(stored["token_id"].max()) + 1 if len(stored) else 1, np.uint8)
    lengths[stored["token_id"].to_numpy(np.int64)] = stored["n_bits"]
    table = lengths.tobytes()

    def unpack(batches):
        code = _prefix_code(table)
        for batch in batches:
            for a, b in slices_by_size(batch.column("n_tokens").to_numpy(), SLICE_TOKENS):
                rows = batch.slice(a, b - a).to_pylist()
                ids = code.decode([(r["bits"], np.array(r["checkpoints"], np.int64), r["n_tokens"]) for r in rows])
                own = [np.array(r["doc_tokens"], np.int64) for r in rows]
                starts = np.concatenate([r["start"] + offsets_of(n)[:-1] for r, n in zip(rows, own)])
                ends = offsets_of(np.concatenate(own))
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array([i for r in rows for i in r["doc_ids"]], pa.int64()), pa.array(starts), pa.array(np.diff(ends)),
                    pa.array([raw[4 * a: 4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = totals.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    placed = blocks.join(F.broadcast(earlier), "part").select(  # one small row per written part
        (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "doc_ids", "doc_tokens", "checkpoints", "bits")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_store_at(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents table to a new token store and list what it holds, with each
    document's checksum taken from the ids read back."""
    folder = work_folder(spark, "token-store")
    write_tokens(read_table(spark, root, "documents"),
                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
