"""Canonical, length-limited Huffman codes for token ids, with block-wise numpy coding.

Code lengths come from the package-merge method (Larmore and Hirschberg, 1990). The code is
canonical, so the length of every id's code is all a reader needs. Codes are written most
significant bit first. A decoder looks ``max_bits`` bits up in one table; a block lists the
bit at which every ``CHECKPOINT``-th token starts, so all these stretches are decoded side by
side.
"""

from __future__ import annotations

import numpy as np

from orderlake.llm.ragged import offsets_of

MAX_BITS = 20
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code, 0 for symbols that never occur; no code is over ``max_bits``."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        out[used] = 1
        return out
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    packages = np.empty(0)
    from_leaf = []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        from_leaf.append(by_weight < len(leaves))
        merged = merged[by_weight]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    wanted, bits = 2 * len(order) - 2, np.zeros(len(order), np.int64)
    for level in reversed(from_leaf):
        n_leaves = int(level[:wanted].sum())
        bits[:n_leaves] += 1
        wanted = 2 * (wanted - n_leaves)
    out[order] = bits
    return out


class PrefixCode:
    """Encoder and decoder for one table of code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        used = np.flatnonzero(self.lengths)
        self._order = used[np.argsort(self.lengths[used], kind="stable")]
        bits = self.lengths[self._order].astype(np.int64)
        self.max_bits = int(bits.max(initial=1))
        spans = np.int64(1) << (self.max_bits - bits)
        self._codes = np.zeros(len(self.lengths), np.uint64)
        self._codes[self._order] = (offsets_of(spans)[:-1] >> (self.max_bits - bits)).astype(np.uint64)
        self._spans, self._table = spans, None

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the bit where each ``CHECKPOINT``-th id starts."""
        if not len(ids):
            return b"", np.empty(0, np.int64)
        bits = self.lengths[ids].astype(np.int64)
        at = offsets_of(bits)
        starts, end = at[:-1], int(at[-1])
        aligned = self._codes[ids] << (64 - bits).astype(np.uint64)
        inside = (starts & 63).astype(np.uint64)
        words = np.zeros((end + 63) // 64 + 1, np.uint64)
        index = starts >> 6
        first = np.flatnonzero(np.diff(index, prepend=-1))
        words[index[first]] = np.bitwise_or.reduceat(aligned >> inside, first)
        over = np.flatnonzero((starts & 63) + bits > 64)  # one id at most runs into the next word
        words[index[over] + 1] |= aligned[over] << (np.uint64(64) - inside[over])
        return words.astype(">u8").tobytes()[: (end + 7) // 8], starts[::CHECKPOINT]

    def _lookup(self) -> tuple[np.ndarray, np.ndarray]:
        if self._table is None:
            size = 1 << self.max_bits
            symbols, bits = np.zeros(size, np.uint32), np.zeros(size, np.uint8)
            filled = int(self._spans.sum())
            symbols[:filled] = np.repeat(self._order, self._spans)
            bits[:filled] = np.repeat(self.lengths[self._order], self._spans)
            self._table = symbols, bits
        return self._table

    def decode(self, blocks: list[tuple[bytes, np.ndarray, int]]) -> np.ndarray:
        """Ids of several blocks (bits, checkpoints, number of ids), one block after another."""
        if not blocks:
            return np.empty(0, np.uint32)
        symbols, bits = self._lookup()
        slack = bytes(CHECKPOINT * self.max_bits // 8 + 8)
        raw = np.frombuffer(b"".join([b for b, _, _ in blocks]) + slack, np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        base = offsets_of(np.array([8 * len(b) for b, _, _ in blocks], np.int64))
        at = np.concatenate([base[i] + marks for i, (_, marks, _) in enumerate(blocks)])
        sizes = np.concatenate([np.minimum(CHECKPOINT, n - CHECKPOINT * np.arange(len(marks)))
                                for _, marks, n in blocks]).astype(np.int64)
        out = np.empty((len(at), CHECKPOINT), np.uint32)
        shift = 32 - self.max_bits
        for step in range(int(sizes.max(initial=0))):
            code = ((window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(shift)).astype(np.int64)
            out[:, step] = symbols[code]
            at = at + bits[code]
        return out[np.arange(CHECKPOINT) < sizes[:, None]]
