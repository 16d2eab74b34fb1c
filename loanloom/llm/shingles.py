"""Tokenize text and compute 64-bit hashes of words and word n-grams. Hash collisions are treated as matches."""

import re
import unicodedata
from collections.abc import Sequence
from string import punctuation

import numpy as np
from xxhash import xxh3_64_intdigest

from loanloom.llm.batches import decode

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_ASCII_SIGNS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_LATIN_RUN = re.compile("[^\0-\x7fÀ-ÖØ-öø-ɏ]+")

# Unicode character name prefixes for scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def split_normalized_words(text: bytes) -> list[bytes]:
    """Case-fold the text and split on ASCII whitespace and punctuation."""
    return decode(text).casefold().encode().translate(_PUNCTUATION_TO_SPACE).split()


class _WordBoundaryTable(dict):
    """A lazily populated translation table that marks word boundaries with spaces.

    Anything other than a letter, mark or digit becomes a space. Characters of unspaced scripts are padded with spaces.
    """

    def __missing__(self, code: int) -> str:
        character = chr(code) if unicodedata.category(chr(code))[0] in "LMN" else " "
        is_unspaced_script = unicodedata.name(character, "").startswith(
            _UNSPACED_SCRIPTS
        )
        return self.setdefault(
            code, f" {character} " if is_unspaced_script else character
        )


_WORD_BOUNDARY_TABLE = _WordBoundaryTable()


def unicode_words(text: bytes) -> list[bytes]:
    """Tokenize into runs of letters, marks and digits after NFKC normalization and case folding.

    In unspaced scripts, each character is a separate token.
    """
    normalized = unicodedata.normalize("NFKC", decode(text)).casefold()
    segmented = _NON_LATIN_RUN.sub(
        lambda match: match[0].translate(_WORD_BOUNDARY_TABLE), normalized
    )
    return segmented.encode().translate(_ASCII_SIGNS_TO_SPACE).split()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, spreading their entropy across all bits."""
    values = (values ^ (values >> 32)) * ODD_MULTIPLIER
    return values ^ (values >> 29)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each window of `ngram_size` consecutive word hashes, in order."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    rolling_hashes = hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        rolling_hashes = (
            rolling_hashes * ODD_MULTIPLIER + hashes[offset : offset + num_ngrams]
        )
    return mix_hashes(rolling_hashes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def shingle_set(words: Sequence[bytes], ngram_size: int) -> np.ndarray:
    """Return the sorted, deduplicated hashes of all word n-grams.

    Input shorter than `ngram_size` produces a single shingle, and empty input produces none.
    """
    shingles = np.sort(
        ngram_hashes(word_hashes(words), max(min(ngram_size, len(words)), 1))
    )
    return shingles[is_run_start(shingles)]


def count_overlap(values: np.ndarray, sorted_set: np.ndarray) -> int:
    """Count how many of `values` are in `sorted_set`, which must not be empty."""
    return int(
        np.count_nonzero(
            sorted_set.take(sorted_set.searchsorted(values), mode="clip") == values
        )
    )
