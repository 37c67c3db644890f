"""Token ids of whole texts from a word-level BPE tokenizer, with common words encoded once per worker process."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NOTHING = pa.scalar(b"", pa.large_binary())
_STOPS = "!#$%&)*,.:;?"
_WORDS_AT_ONCE = 200


def _by_word(texts: pa.LargeStringArray, encode: Callable[[pa.LargeStringArray], pa.LargeBinaryArray]) -> pa.LargeBinaryArray:
    """Each text's words, split at ASCII white space, replaced by what `encode` gives for the distinct ones."""
    words = pc.ascii_split_whitespace(texts)
    distinct = words.flatten().dictionary_encode()
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, encode(distinct.dictionary).take(distinct.indices)), _NOTHING)


def _plain(words: pa.LargeStringArray) -> pa.LargeStringArray:
    """The words in a spelling with the same ids but fewer different ones: lower case, final punctuation apart.

    Only words of letters change case, as others may hold combining marks or
    special tokens. The dotted capital I has no lower case of one letter, and
    some letters without case end in a mark that joins the punctuation.
    """
    letters = pc.and_not(pc.utf8_is_alpha(pc.ascii_rtrim(words, characters=_STOPS)), pc.match_substring(words, "\u0130"))
    return pc.replace_substring_regex(pc.if_else(letters, pc.utf8_lower(words), words), rf"(\p{{Ll}})([{_STOPS}]+)$", r"\1 \2")


def _strings(words: pa.LargeStringArray, at: np.ndarray) -> list[str]:
    return words.take(pa.array(at)).to_numpy(zero_copy_only=False).tolist()


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker process's encoder; its tasks share the words it knows."""
    return WordEncoder(tokenizer_file)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space.

    Such a tokenizer's ids of a text are those of its words in order, so each
    distinct word is encoded once and kept. The `keep` words used last stay in
    the store; one that comes again later is encoded again.
    """

    def __init__(self, tokenizer_file: str, keep: int = 300_000):
        # Tasks share the machine's cores already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._keep = keep
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _each(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in found]

    def _together(self, words: list[str]) -> list[bytes]:
        """The ids of each word, many encoded at a time as one text, unless the tokenizer takes one of them apart."""
        result: list[bytes] = []
        for first in range(0, len(words), _WORDS_AT_ONCE):
            line = words[first : first + _WORDS_AT_ONCE]
            found = self._tokenizer.encode(" ".join(line), add_special_tokens=False)
            word_of = found.word_ids
            if None in word_of or word_of[-1:] != [len(line) - 1]:
                result += self._each(line)
                continue
            ids = struct.pack(f"<{len(word_of)}I", *found.ids)
            at = (4 * np.searchsorted(word_of, np.arange(len(line) + 1))).tolist()
            result += (ids[a:b] for a, b in zip(at, at[1:]))
        return result

    def _known(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of distinct words, which become the latest in the store."""
        at = pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy().astype(np.int64)
        letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        whole, other = np.flatnonzero((at < 0) & letters), np.flatnonzero((at < 0) & ~letters)
        new = self._together(_strings(words, whole)) + self._each(_strings(words, other))
        unused = np.ones(len(self._words), dtype=bool)
        unused[at[at >= 0]] = False
        at[np.concatenate([whole, other])] = len(self._words) + np.arange(len(new))
        ids = pa.concat_arrays([self._ids, pa.array(new, pa.large_binary())]).take(pa.array(at))
        self._words = pa.concat_arrays([words, self._words.filter(pa.array(unused))])[: self._keep]
        self._ids = pa.concat_arrays([ids, self._ids.filter(pa.array(unused))])[: self._keep]
        return ids

    def ids(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return _by_word(texts.cast(pa.large_string()), lambda words: _by_word(_plain(words), self._known))
