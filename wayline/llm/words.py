"""Vectorised word and sentence tokenisation of text batches into flat NumPy arrays of offsets and 64-bit hashes."""

import re
import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from wayline.functions.ragged import parent_indices

# Sentence terminators: those that must be followed by whitespace, and those that always end a sentence.
_SPACED_STOPS = ".!?…।؟"
_HARD_STOPS = "\n。！？"
# Kana and Han characters, which are written without spaces between words.
_UNSPACED_SCRIPTS = re.compile(
    r"[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U000323af]"
)

_HASH_BASE = 0x9E3779B97F4A7C15


class SpanHasher:
    """Polynomial hashes of arbitrary spans of a sequence. Equal spans have equal hashes regardless of position."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(_HASH_BASE, -len(values), 2**64))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        hashes = (
            (self._sums[end] - self._sums[start])
            * self._powers[-1 - start]
            * self._unshift
        )
        # Apply the SplitMix64 finaliser so that every bit depends on the whole span.
        hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
        hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
        return (hashes ^ (hashes >> 31)).view(np.int64)


class Sentences(NamedTuple):
    """Sentence i contains words `bounds[i]:bounds[i + 1]` and spans `start[i]:end[i]` of text `owner[i]`."""

    bounds: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Words:
    """Case-insensitive tokens made of letters, marks and digits. In Chinese and Japanese each character is a word.

    Text i contains words `bounds[i]:bounds[i + 1]`. Word j has the hash `hashes[j]` and spans the code points
    `start[j]:end[j]` of text `owner[j]`.
    """

    def __init__(self, texts: Sequence[str]):
        self._codes = np.frombuffer(
            "\n".join([*texts, "\n"]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self._codes))
        self._text_at = np.cumsum([0, *(len(text) + 1 for text in texts)])
        folded_codes = self._mapped(_folded, np.uint32)
        is_word_char = folded_codes != 0
        is_joining = self._mapped(_is_joining_char, bool)
        joins_prev = np.concatenate(
            [[False], is_joining[:-1] & is_joining[1:], [False]]
        )
        self._at = np.flatnonzero(is_word_char & ~joins_prev[:-1])
        self._until = np.flatnonzero(is_word_char & ~joins_prev[1:]) + 1
        self._hasher = SpanHasher(folded_codes)

        self.bounds = np.searchsorted(self._at, self._text_at)
        self.owner = parent_indices(self.bounds)
        self.start, self.end = (
            self._at - self._text_at[self.owner],
            self._until - self._text_at[self.owner],
        )
        self.hashes = self._hasher(self._at, self._until)

    def stems(self, prefix_len: int) -> np.ndarray:
        """Hash each word's prefix, inverting the bits to distinguish the result from whole-word hashes."""
        return ~self._hasher(self._at, np.minimum(self._until, self._at + prefix_len))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every word n-gram within a text."""
        start_idx = np.flatnonzero(
            np.arange(len(self.hashes)) + n <= self.bounds[1:][self.owner]
        )
        return start_idx, SpanHasher(self.hashes)(start_idx, start_idx + n)

    def sentences(self) -> Sentences:
        """Return sentences with at least one word, each including its terminator and one trailing whitespace character."""
        is_sentence_end = self._mapped(_HARD_STOPS.__contains__, bool)
        is_sentence_end[1:] |= (
            self._mapped(_SPACED_STOPS.__contains__, bool)[:-1]
            & self._mapped(str.isspace, bool)[1:]
        )
        breaks = np.concatenate([[0], np.flatnonzero(is_sentence_end) + 1])
        next_word = np.searchsorted(self._at, breaks)
        nonempty_idx = np.flatnonzero(np.diff(next_word))
        text_idx = self.owner[next_word[nonempty_idx]]
        text_start = self._text_at[text_idx]
        end = np.minimum(breaks[nonempty_idx + 1], self._text_at[text_idx + 1] - 1)
        return Sentences(
            np.append(next_word[nonempty_idx], len(self._at)),
            text_idx,
            breaks[nonempty_idx] - text_start,
            end - text_start,
        )

    def _mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map `func` over all characters, evaluating it once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet.tolist()]
        return lookup.take(self._codes)


def _is_joining_char(character: str) -> bool:
    """Return whether a character can be part of a multi-character word."""
    return _folded(character) != 0 and not _UNSPACED_SCRIPTS.match(character)


def _folded(character: str) -> int:
    """Return the case-folded code point of a word character, or 0 for any other character."""
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])
