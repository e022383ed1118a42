"""Words of many texts at once, as codes of a dictionary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.ragged import slices_by_bytes

SLICE_BYTES = 8 << 20

# For each byte what becomes of it, if words are letters and everything beyond ASCII: A-Z are
# lower-cased, other ASCII characters become spaces.
LETTERS = np.full(256, 0x20, np.uint8)
LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
LETTERS[0x80:] = np.arange(0x80, 0x100)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts, one after another, and where each text starts; NULL counts as empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def coded_words(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of every word's text, the word's code, and the words that the codes stand for.

    Words are what lies between ASCII white space.
    """
    texts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw))
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    of = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    filled = pc.binary_length(words).to_numpy() > 0  # white space at either end leaves an empty word
    coded = words.filter(pa.array(filled)).dictionary_encode()
    return of[filled], coded.indices.to_numpy().astype(np.int64), coded.dictionary


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts with about ``limit`` bytes of text."""
    for batch in batches:
        for start, end in slices_by_bytes(batch.column("text"), limit):
            yield batch.slice(start, end - start)
