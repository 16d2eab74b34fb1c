"""Tokenize documents and extract word-shape and context features for tokens that could be part of an entity."""

import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from struct import Struct
from zlib import crc32

import numpy as np

from loanloom.llm.batches import WordCache
from loanloom.llm.lexicon import Lexicon
from loanloom.llm.shingles import ODD_MULTIPLIER

PREFIX_LENGTH = 4
STEM_LENGTH = 5

# Matches a name such as O'Brien, a decimal number, a word, a contraction suffix, any other symbol, or a break.
TOKEN_PATTERN = re.compile(
    r"[OD]['’][A-Z][a-z]\w*|[0-9]+\.[0-9]+|\w+|\b['’][A-Za-z]{1,2}\b|[^\w\s]|\n[ \t]*|[ \t]{2,}|\t"
)

# Connectors that can appear between the parts of a name or number.
NAME_PARTICLES = "al bin da de del der di du la van von".split()
_CONNECTOR_SHAPES = {
    ".": "stop",
    "-": "hyphen",
    **dict.fromkeys(NAME_PARTICLES, "particle"),
}

_PLAIN_SHAPES = ("gap", "break", "mark", "lower", "stop", "hyphen", "particle")
_CAPITALIZED_SHAPES = ("initial", "title", "upper", "long upper", "mixed", "long mixed")
_DIGIT_SHAPES = ("digits", "more digits", "long digits", "endless digits")
_CODE_SHAPES = ("short code", "code", "longer code", "long code")
_SHAPE_IDS = {
    name: i
    for i, name in enumerate(
        _PLAIN_SHAPES + _CAPITALIZED_SHAPES + _DIGIT_SHAPES + _CODE_SHAPES
    )
}
_SURNAME_PREFIX_PATTERN = re.compile("(?:[OD]['’]|Ma?c)(?=[A-Z].)")

# The `look` field packs a token's lexicon group and shape into one value.
_ATTRIBUTES_DTYPE = np.dtype(
    [
        ("word", "<u4"),
        ("stem", "<u4"),
        ("prefix", "<u2"),
        ("look", "<u2"),
        ("shape", "u1"),
    ]
)
_STRUCT_FORMAT = "<IIHHB"

# Features for a token's unary potential. Each template combines (attribute, token offset) pairs.
_FEATURE_TEMPLATES = (
    [("shape", 0)],
    *([("word", offset)] for offset in (-2, -1, 0, 1)),
    *([("look", offset)] for offset in (-1, 0, 1)),
    [("prefix", 0), ("shape", 0)],
    [("look", -1), ("look", 0)],
    [("look", 0), ("look", 1)],
    [("shape", -1), ("shape", 0), ("shape", 1)],
    [("word", -1), ("shape", 0)],
    [("look", -2), ("shape", -1), ("shape", 0)],
    [("word", -2), ("shape", -1)],
    [("word", -3), ("shape", -2), ("shape", -1)],
    [("shape", 0), ("shape", 1), ("look", 2)],
)
SHAPE_FEATURE_INDEX = 0

# Number of padding tokens between documents, enough that no feature window reaches into another document.
_GAP_TOKENS = 3

# Text is tokenized in chunks, since a list of token strings uses many times the memory of the text itself.
_TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,65536}\s*\S*")


def _get_token_shape(token: str) -> str:
    if token.isspace():
        return "break"
    if token in _CONNECTOR_SHAPES:
        return _CONNECTOR_SHAPES[token]
    if token.isalpha():
        if token == token.lower():
            return "lower"
        if token.istitle():
            return "initial" if len(token) == 1 else "title"
        return ("long " if len(token) >= 16 else "") + (
            "upper" if token.isupper() else "mixed"
        )
    if token.isdigit():
        return _DIGIT_SHAPES[bisect((5, 12, 20), len(token))]
    if len(token) < 2:
        return "mark" if token else "gap"
    if "." in token or not any(map(str.isdigit, token)):
        return "lower"
    return _CODE_SHAPES[bisect((6, 8, 16), len(token))]


@dataclass(frozen=True)
class CandidateTokens:
    """Entity candidates in a batch of documents: tokens with a capital or digit, and the connectors between them.

    `features` has one row of hash keys per feature. The tokens indexed by `notable` also have spelling and stem keys,
    which are scoped to their document.
    """

    documents: np.ndarray
    positions: np.ndarray
    features: np.ndarray
    notable: np.ndarray
    spellings: np.ndarray
    stems: np.ndarray

    @property
    def follows_open(self) -> np.ndarray:
        """Whether each token immediately follows another candidate in the same document."""
        return (np.diff(self.positions, prepend=-2) == 1) & (
            np.diff(self.documents, prepend=-1) == 0
        )


class TokenFeaturizer:
    """Extracts token features using a lexicon, caching the attributes of previously seen tokens."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.known, self.pack = (
            lexicon,
            WordCache(self._attributes),
            Struct(_STRUCT_FORMAT).pack,
        )

    def read(self, texts: Sequence[str]) -> CandidateTokens:
        """Tokenize the texts and return the candidate tokens with their features."""
        packed = [b"".join(self._pieces(text)) for text in texts]
        doc_starts = np.cumsum([0, *map(len, packed)]) // _ATTRIBUTES_DTYPE.itemsize
        tokens = np.frombuffer(b"".join(packed), _ATTRIBUTES_DTYPE)
        indices = np.flatnonzero(_is_entity_candidate(tokens["shape"], tokens["word"]))
        doc_ids = doc_starts.searchsorted(indices, "right") - 1
        candidates = tokens[indices]

        def at_offset(attribute: str, offset: int) -> np.ndarray:
            return tokens[attribute][indices + offset]

        is_repeat = (at_offset("word", -1) == candidates["word"]) | (
            at_offset("word", 1) == candidates["word"]
        )
        feature_inputs = chain(
            (
                [at_offset(*part) for part in template]
                for template in _FEATURE_TEMPLATES
            ),
            [[is_repeat, candidates["shape"]]],
        )
        features = np.empty((len(_FEATURE_TEMPLATES) + 1, len(indices)), np.uint64)
        for i, attributes in enumerate(feature_inputs):
            features[i] = i + 1
            for values in attributes:
                features[i] = features[i] * ODD_MULTIPLIER + values
        notable = np.flatnonzero(candidates["stem"])
        link_keys = (
            doc_ids[notable] << 32 | candidates[attribute][notable]
            for attribute in ("word", "stem")
        )
        return CandidateTokens(
            doc_ids, indices - doc_starts[doc_ids], features, notable, *link_keys
        )

    def _pieces(self, text: str) -> Iterator[bytes]:
        for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
            yield b"".join(map(self.known.__getitem__, TOKEN_PATTERN.findall(chunk[0])))
        yield self.known[""] * _GAP_TOKENS

    def _attributes(self, token: str) -> bytes:
        folded = token.casefold()
        word_hash = crc32(folded.strip().encode())
        if token.islower() and token.isalpha() and token not in _CONNECTOR_SHAPES:
            return self.pack(
                word_hash,
                0,
                0,
                self.lexicon.plain_group(folded) << 8 | _SHAPE_IDS["lower"],
                _SHAPE_IDS["lower"],
            )
        surname_prefix = _SURNAME_PREFIX_PATTERN.match(token)
        shape = _SHAPE_IDS[
            _get_token_shape(token[surname_prefix.end() :] if surname_prefix else token)
        ]
        is_notable = shape >= len(_PLAIN_SHAPES) and len(token) > 2
        stem_hash = (
            crc32(folded[:STEM_LENGTH].encode()) if token.isalpha() else word_hash
        ) * is_notable
        prefix_hash = (crc32(token[:PREFIX_LENGTH].encode()) >> 16) * (
            len(token) > 3 * PREFIX_LENGTH
        )
        group = (
            self.lexicon.group(folded)
            if shape == _SHAPE_IDS["title"]
            else self.lexicon.plain_group(folded)
        )
        return self.pack(word_hash, stem_hash, prefix_hash, group << 8 | shape, shape)


def _is_entity_candidate(shapes: np.ndarray, words: np.ndarray) -> np.ndarray:
    # Treat a token that occurs three or more times in a row as filler.
    is_run_interior = (words == np.roll(words, 1)) & (words == np.roll(words, -1))
    is_filler = (
        is_run_interior | np.roll(is_run_interior, 1) | np.roll(is_run_interior, -1)
    )
    has_entity_shape = (shapes >= len(_PLAIN_SHAPES)) & ~is_filler
    is_joinable = (shapes >= _SHAPE_IDS["stop"]) & ~is_filler
    before, after = (
        np.roll(
            has_entity_shape | (is_joinable & np.roll(has_entity_shape, shift)), shift
        )
        for shift in (1, -1)
    )
    return has_entity_shape | (is_joinable & before & after)
