"""Whole texts through a ``tokenizers`` file, encoding every distinct word once.

A tokenizer that drops white space never forms a token across it, so a text can be cut at
white space, however long it is, and its ids are those of its words in order. Words repeat
far more than texts do, and their stems, without case and the marks behind, more still: each
worker keeps the stems it has seen (a bounded number, then it starts afresh) and only hands new ones
to the library. Finding words, stems and known stems is left to Arrow.

Where the tokenizer reads a word of plain letters as lower-case letters and marks, its model is
asked directly, which is much faster than the whole library; a few sample words tell whether it does.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.ragged import offsets_of, take_rows

MAX_KEPT_STEMS = 800_000
MARKS = ".,;:!?"
PLAIN = "^[A-Za-z]+$"
# Letters that stay one letter in lower case and when composed, so that marks behind them stay apart.
LAST_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿА-яα-ω]$"


class WordEncoder:
    """Ids of texts under one tokenizer file, without added special tokens."""

    def __init__(self, path: str, max_kept: int = MAX_KEPT_STEMS):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_kept = max_kept
        self._forget()
        whole, *parts = self._encode(["a b\n c.", "a", "b", "c."])
        if whole != list(chain.from_iterable(parts)):
            raise ValueError(f"{path} keeps white space: its texts cannot be cut there")
        samples = ["Probe", "sample,", "WORDS!!", "a.", "unlikelyword?!"]
        self._plain = True
        ids, lengths = self._word_ids(pa.array(samples))
        cuts = offsets_of(lengths)
        self._plain = [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])] == self._encode(samples)
        self._forget()

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch(words, add_special_tokens=False)]

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int64)
        self._starts = np.empty(0, np.int64)

    def _learn(self, stems: pa.Array) -> np.ndarray:
        """Keep the ids of new, distinct stems and return their places: plain letters are encoded by the
        model, anything else by the whole library."""
        plain = pc.match_substring_regex(stems, PLAIN) if self._plain else pa.array(np.zeros(len(stems), bool))
        letters, others = stems.filter(plain), stems.filter(pc.invert(plain))
        tokenize = self._tokenizer.model.tokenize
        rows = [[token.id for token in tokenize(stem)] for stem in letters.to_pylist()]
        rows += self._encode(others.to_pylist())
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        flat = np.fromiter(chain.from_iterable(rows), np.uint32, int(lengths.sum()))
        places = np.empty(len(stems), np.int64)
        places[np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")] = len(self._known) + np.arange(len(stems))
        self._known = pa.concat_arrays([self._known, letters, others])
        self._starts = np.concatenate([self._starts, len(self._ids) + offsets_of(lengths)[:-1]])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, flat])
        return places

    def _slots(self, stems: pa.Array) -> np.ndarray:
        """Place of every stem among the known ones, after learning those that are new."""
        coded = stems.dictionary_encode()
        distinct = coded.dictionary
        found = pc.index_in(distinct, self._known)
        places = found.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        if found.null_count:
            places[places < 0] = self._learn(distinct.filter(found.is_null()))
        return places[coded.indices.to_numpy(zero_copy_only=False)]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words one after another, and the number of ids of each: those of the stem,
        then those of the marks behind it."""
        if len(self._known) > self._max_kept:
            self._forget()
        if self._plain:
            stems = pc.utf8_rtrim(words, MARKS)
            cut = pc.and_(pc.not_equal(pc.binary_length(stems), pc.binary_length(words)), pc.match_substring_regex(stems, LAST_LETTER))
            marked = np.flatnonzero(cut.to_numpy(zero_copy_only=False))
            stems = pc.if_else(cut, stems, words)
            stems = pc.if_else(pc.match_substring_regex(stems, PLAIN), pc.ascii_lower(stems), stems)
            marks = pc.replace_substring_regex(words.take(pa.array(marked)), f"^.*[^{MARKS}]", "")
        else:
            stems, marked, marks = words, np.empty(0, np.int64), words.slice(0, 0)
        slots = self._slots(pa.concat_arrays([stems, marks]))
        order = np.argsort(np.concatenate([np.arange(len(words)), marked]), kind="stable")  # marks follow their stem
        lengths = self._lengths[slots]
        own = lengths[: len(words)].copy()
        own[marked] += lengths[len(words):]
        return take_rows(self._ids, self._starts[slots][order], lengths[order]), own

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every word of the texts as a place among the distinct ones, the number of words of each text,
        and the distinct words' ids and numbers of ids."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        return (coded.indices.to_numpy(zero_copy_only=False), pc.list_value_length(split).to_numpy(zero_copy_only=False),
                *self._word_ids(coded.dictionary))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of every text."""
        words, per_text, _, sizes = self._words(texts)
        return np.diff(offsets_of(sizes[words])[offsets_of(per_text)])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each."""
        words, per_text, ids, sizes = self._words(texts)
        lengths = sizes[words]
        return take_rows(ids, offsets_of(sizes)[words], lengths), np.diff(offsets_of(lengths)[offsets_of(per_text)])

    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size(with_added_tokens=True)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)
