"""Extract terms from text as 64-bit hashes: lowercased words, plus their stems so that inflected forms match."""

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

from airlag.llm.arrays import SpanHasher

STEM_LETTERS = (4, 5, 6, 7)
FAMILY_WORDS = 5
_CHUNK_CHARACTERS = 1 << 18
_WHITE_SPACE_OR_END = re.compile(r"\s|$")
_FILTER_BITS = 20


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that is true for letters, marks and numbers."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in range(sys.maxunicode + 1)
        ]
    )


def _word_spans(text: str) -> Iterator[tuple[SpanHasher, np.ndarray, np.ndarray]]:
    """Yield (hasher, word starts, word ends) for each chunk. Long texts are split at whitespace to bound memory."""
    start = 0
    while start < len(text):
        end = _WHITE_SPACE_OR_END.search(
            text, min(start + _CHUNK_CHARACTERS, len(text))
        ).end()
        code_points = np.frombuffer(
            f" {text[start:end].lower()} ".encode("utf-32-le"), np.uint32
        )
        is_word_char = _word_character_mask().take(code_points)
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        yield SpanHasher(code_points), boundaries[::2], boundaries[1::2]
        start = end


def extract_terms(text: str) -> np.ndarray:
    """Return one hash for every occurrence of a word or stem."""
    term_hashes = [np.zeros(0, np.int64)]
    for hasher, starts, ends in _word_spans(text):
        term_hashes.append(hasher.between(starts, ends))
        for stem_length in STEM_LETTERS:
            stem_starts = starts[ends - starts > stem_length]
            term_hashes.append(~hasher.between(stem_starts, stem_starts + stem_length))
    return np.concatenate(term_hashes)


def family(text: str) -> int | None:
    """Return the MinHash of the text's five-word shingles, or None if it has none. Near duplicates usually share it."""
    shingle_hashes = (
        hasher.between(starts[: 1 - FAMILY_WORDS], ends[FAMILY_WORDS - 1 :])
        for hasher, starts, ends in _word_spans(text)
    )
    return min(
        (
            int(chunk_hashes.min())
            for chunk_hashes in shingle_hashes
            if len(chunk_hashes)
        ),
        default=None,
    )


class Vocabulary:
    """Maps terms to zero-based indices and counts them in texts. The last index, `rest`, is for out-of-vocabulary terms."""

    def __init__(self, terms: list[int]):
        self._terms = np.sort(np.array(terms, np.int64))
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[self._terms >> (64 - _FILTER_BITS)] = True
        self.rest = len(self._terms)

    def __len__(self) -> int:
        return self.rest + 1

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's sorted term indices and their counts. Both are empty if no term is in the vocabulary."""
        terms = extract_terms(text)
        candidates = terms[self._may_hold[terms >> (64 - _FILTER_BITS)]]
        positions = np.searchsorted(self._terms, candidates, "right") - 1
        indices, counts = np.unique(
            positions[self._terms[positions] == candidates], return_counts=True
        )
        if len(indices) and (oov_count := len(terms) - counts.sum()):
            return np.append(indices, self.rest), np.append(counts, oov_count)
        return indices, counts
