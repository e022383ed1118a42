"""Byte-level BPE encoding and decoding from a rank file, on padded numpy matrices.

A text is cut by the split pattern and every distinct piece is encoded once per worker. New
pieces of similar length share a matrix, one padded row each. In every round each row merges its
leftmost pair of minimum rank; pairs are found in a hash table of all pairs that make a token,
rows are closed up after the merge and finished rows leave the matrix. A piece too long for a
matrix is merged in the same order with a heap.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.ragged import offsets_of, slices_by_bytes, slices_by_size, take_rows
from orderlake.sources.tables import read_table

# How texts are cut before merging; published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MAX_KEPT_PIECES = 100_000
LONG_PIECE = 1024
MATRIX_CELLS = 1 << 18
SLICE_BYTES = 1 << 20
SLICE_IDS = 1 << 17
NO_RANK = np.int64(1) << 40


class PairTable:
    """(left id, right id) -> id of the joined token, by open addressing."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self._mask = np.int64((1 << int(4 * len(pairs) + 16).bit_length()) - 1)
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._merged = np.full(self._mask + 1, NO_RANK, np.int64)
        self._probes = 0
        slots, left = self._home(pairs), np.arange(len(pairs))
        while len(left):
            self._probes += 1
            free = left[self._keys[slots[left]] < 0]
            self._keys[slots[free]] = pairs[free]  # of several for one slot, the last one stays
            self._merged[slots[free]] = merged[free]
            left = left[self._keys[slots[left]] != pairs[left]]
            slots[left] = (slots[left] + 1) & self._mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(20)).astype(np.int64) & self._mask

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined ids, ``NO_RANK`` where a pair makes no token or a side is padding (-1)."""
        keys = (left << 32) | right
        out = np.full(keys.shape, NO_RANK, np.int64)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        slots = self._home(keys[todo])
        for _ in range(self._probes):
            held = self._keys[slots]
            hit = held == keys[todo]
            out[todo[hit]] = self._merged[slots[hit]]
            on = ~hit & (held >= 0)
            todo, slots = todo[on], (slots[on] + 1) & self._mask
            if not len(todo):
                break
        return out


class ByteBpe:
    """One rank file: token bytes by id, with pieces encoded as the ranks say."""

    def __init__(self, path: str, pattern: str = PATTERN, max_kept: int = MAX_KEPT_PIECES):
        import regex

        with open(path, "rb") as lines:
            self._ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())}
        self._split = regex.compile(pattern).findall
        self._max_kept = max_kept
        size = max(self._ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self._ranks.items():
            tokens[rank] = token
        self._token_lengths = np.fromiter(map(len, tokens), np.int64, size)
        self._token_starts = offsets_of(self._token_lengths)[:-1]
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._byte_ids = np.array([self._ranks[bytes([b])] for b in range(256)], np.int64)
        self._forget()

    @cached_property
    def _pairs(self) -> PairTable:
        """All pairs that make a token; built for the first encoding, as decoding needs none."""
        found = [(left << 32 | right, rank) for token, rank in self._ranks.items() for cut in range(1, len(token))
                 if (left := self._ranks.get(token[:cut])) is not None
                 and (right := self._ranks.get(token[cut:])) is not None]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return PairTable(pairs[:, 0], pairs[:, 1])

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids = np.empty(0, np.int32)
        self._lengths = np.empty(0, np.int64)
        self._starts = np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each."""
        if len(self._slots) > self._max_kept:
            self._forget()
        pieces = [self._split(t) for t in texts]
        slots = self._slots
        new = list(set(chain.from_iterable(pieces)).difference(slots))
        if new:
            slots.update(zip(new, range(len(slots), len(slots) + len(new))))
            ids, lengths = self.encode_pieces([p.encode("utf-8") for p in new])
            self._starts = np.concatenate([self._starts, len(self._ids) + offsets_of(lengths)[:-1]])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, ids])
        per_text = np.fromiter(map(len, pieces), np.int64, len(pieces))
        own = np.fromiter(map(slots.__getitem__, chain.from_iterable(pieces)), np.int64, int(per_text.sum()))
        lengths = self._lengths[own]
        return take_rows(self._ids, self._starts[own], lengths), np.diff(offsets_of(lengths)[offsets_of(per_text)])

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that no pair may leave, one after another, and the number of ids of each."""
        rows: list[np.ndarray | None] = [None] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        whole = np.fromiter((self._ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        for i in np.flatnonzero(whole >= 0):
            rows[i] = whole[i: i + 1]
        for i in np.flatnonzero((whole < 0) & (sizes > LONG_PIECE)):
            rows[i] = self._merge_long(self._byte_ids[np.frombuffer(pieces[i], np.uint8)])
        width = 8
        while width <= LONG_PIECE:
            fits = (whole < 0) & (sizes <= width) & (sizes > (width // 2 if width > 8 else 0))
            bucket = np.flatnonzero(fits)
            step = max(1, MATRIX_CELLS // width)
            for a in range(0, len(bucket), step):
                self._merge_matrix(pieces, bucket[a: a + step], width, rows)
            width *= 2
        lengths = np.fromiter((0 if r is None else len(r) for r in rows), np.int64, len(rows))
        kept = [r for r in rows if r is not None]
        return (np.concatenate(kept) if kept else np.empty(0)).astype(np.int32), lengths

    def _merge_matrix(self, pieces: list[bytes], at: np.ndarray, width: int, rows: list) -> None:
        raw = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in at), np.uint8).reshape(-1, width)
        sizes = np.fromiter((len(pieces[i]) for i in at), np.int64, len(at))
        columns = np.arange(width)
        ids = np.where(columns < sizes[:, None], self._byte_ids[raw], -1)
        ranks = self._pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(at), width - 1)
        while len(at):
            best = ranks.argmin(axis=1)
            lowest = np.take_along_axis(ranks, best[:, None], axis=1)[:, 0]
            on = lowest < NO_RANK
            if not on.all():
                for i, row in zip(at[~on], ids[~on]):
                    rows[i] = row[row >= 0]
                at, ids, ranks, best, lowest = at[on], ids[on], ranks[on], best[on], lowest[on]
                if not len(at):
                    break
            # Close the gap: what stands right of the merged pair moves one to the left.
            line = np.arange(len(at))
            ids[line, best] = lowest
            ids = np.where(columns[:-1] > best[:, None], ids[:, 1:], ids[:, :-1])
            ranks = np.where(columns[:-2] > best[:, None], ranks[:, 1:], ranks[:, :-1])
            columns = columns[:-1]
            before = best > 0
            ranks[line[before], best[before] - 1] = self._pairs.find(
                ids[line[before], best[before] - 1], ids[line[before], best[before]])
            after = best < ranks.shape[1]
            ranks[line[after], best[after]] = self._pairs.find(
                ids[line[after], best[after]], ids[line[after], best[after] + 1])
            if not ranks.shape[1]:
                for i, row in zip(at, ids):
                    rows[i] = row[row >= 0]
                break

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        ids = ids.copy()
        n = len(ids)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        first = self._pairs.find(ids[:-1], ids[1:])
        heap = [(int(first[i]), int(i)) for i in np.flatnonzero(first < NO_RANK)]
        heapq.heapify(heap)
        current = np.append(first, NO_RANK)
        while heap:
            rank, i = heapq.heappop(heap)
            if current[i] != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], current[gone] = rank, -1, NO_RANK
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else n
                if left < 0:
                    continue
                found = self._pairs.find(ids[left: left + 1], ids[right: right + 1])[0] if right < n else NO_RANK
                current[left] = found
                if found < NO_RANK:
                    heapq.heappush(heap, (int(found), int(left)))
        return ids[ids >= 0]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all rows of ids one after another, and the number of bytes of each row."""
        sizes = self._token_lengths[ids]
        return take_rows(self._token_bytes, self._token_starts[ids], sizes), np.diff(offsets_of(sizes)[offsets_of(lengths)])


@lru_cache(maxsize=2)
def byte_bpe(path: str, pattern: str = PATTERN) -> ByteBpe:
    """The worker's coder for a rank file, kept between tasks."""
    return ByteBpe(path, pattern)


def _with_column(frame: DataFrame, name: str, kind: T.DataType, make) -> DataFrame:
    """``frame`` with a column added (or replaced) by ``make(batch)``, which yields (batch part, column)."""
    kept = frame.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, kind)])

    def add(batches):
        for batch in batches:
            for part, column in make(batch):
                keep = [i for i, n in enumerate(part.schema.names) if n != name]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in keep), column],
                                                 [*(part.schema.names[i] for i in keep), name])

    return frame.mapInArrow(add, schema)


def encode_texts(frame: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids",
                 pattern: str = PATTERN) -> DataFrame:
    """``frame`` with the ids of every whole text as an array column (a column of that name is replaced).

    A NULL or empty text has no ids. Other columns and repeated rows pass unchanged.
    """

    def encode(batch: pa.RecordBatch):
        coder, column = byte_bpe(ranks_path, pattern), batch.column(batch.schema.names.index(text))
        for a, b in slices_by_bytes(column, SLICE_BYTES):
            flat, lengths = coder.encode(column.slice(a, b - a).fill_null("").to_pylist())
            yield batch.slice(a, b - a), pa.ListArray.from_arrays(
                pa.array(offsets_of(lengths), pa.int32()), pa.array(flat, pa.int32()))

    return _with_column(frame, ids, T.ArrayType(T.IntegerType()), encode)


def decode_ids(frame: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded",
               pattern: str = PATTERN) -> DataFrame:
    """``frame`` with the bytes that every row's ids stand for; NULL ids give no bytes."""

    def decode(batch: pa.RecordBatch):
        coder, column = byte_bpe(ranks_path, pattern), batch.column(batch.schema.names.index(ids))
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        every, ends = column.flatten().to_numpy(zero_copy_only=False), offsets_of(lengths)
        for a, b in slices_by_size(lengths, SLICE_IDS):
            flat, sizes = coder.decode(every[ends[a]: ends[b]], lengths[a:b])
            offsets = pa.py_buffer(offsets_of(sizes).tobytes())
            part = pa.Array.from_buffers(pa.large_binary(), b - a, [None, offsets, pa.py_buffer(flat.tobytes())])
            yield batch.slice(a, b - a), part.cast(pa.binary())

    return _with_column(frame, decoded, T.BinaryType(), decode)


def bpe_round_trip_at(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the multilingual ranks and decode it again: token counts and
    digests of the ids and of the decoded bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, path).drop("text")
    return decode_ids(encoded, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
