"""Exact token counts with a fast path for whole tokens.

A tokenizer never merges across pre-token boundaries, so a text's token count is the sum over its pre-tokens. Before the
corpus is read, each vocabulary string is encoded on its own, and those that produce a single token are collected.
Vocabulary membership is not enough, since a string may be unreachable through merges. Pre-tokens in this set are
counted with a lookup, and only the rest go through the merge step.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import filterfalse

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from loanloom.llm.batches import annotate, decode
from loanloom.llm.tokenization import load_tokenizer, read_tokenizer_file

_SPACE_MARKER = "▁"

# Number of pre-tokens encoded per batch. Merging uses many times the memory of its input.
_MERGE_BATCH_SIZE = 64


class SentencePieceVocabulary:
    """A SentencePiece model. Each pre-token is a run of spaces plus the word that follows it."""

    _PRE_TOKEN = re.compile(" +[^ ]*")

    # SentencePiece prepends a space to every input. This dummy prefix absorbs it, so pre-tokens are encoded unchanged.
    _LEAD = "a"

    def __init__(self, content: bytes):
        self.model = SentencePieceProcessor(model_proto=content)
        self.lead_tokens = len(self.model.encode(self._LEAD))

    def strings(self) -> Iterable[str]:
        """Return the vocabulary strings that can be pre-tokens. Raises if tokens could span pre-token boundaries."""
        pieces = [
            self.model.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            for token_id in range(len(self.model))
        ]
        probe = "  A\tﬁ\n é "
        if self.model.normalize(probe).replace(_SPACE_MARKER, " ") != " " + probe:
            raise ValueError(
                "the model must put a space before a text and otherwise leave it unchanged"
            )
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("the model has tokens that span words")
        return filter(self._PRE_TOKEN.fullmatch, pieces)

    def split(self, text: str) -> tuple[list[str], int]:
        """Return the text's pre-tokens and the number of tokens they do not cover."""
        return (
            self._PRE_TOKEN.findall(" " + text.replace(_SPACE_MARKER, " "))
            if text
            else []
        ), 0

    def merged_count(self, pre_tokens: list[str]) -> int:
        """Count the tokens produced by encoding the pre-tokens, which must be in text order."""
        return (
            len(self.model.encode(self._LEAD + "".join(pre_tokens))) - self.lead_tokens
        )


class JsonVocabulary:
    """A tokenizer in the `tokenizers` JSON format, which defines its own pre-tokenizer."""

    def __init__(self, content: bytes):
        self.tokenizer = load_tokenizer(content)
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    def strings(self) -> Iterable[str]:
        """Return the vocabulary strings that can be pre-tokens."""
        return self.tokenizer.get_vocab(with_added_tokens=False)

    def split(self, text: str) -> tuple[list[str], int]:
        """Return the text's pre-tokens and the number of tokens they do not cover (all, if it has a special token)."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        if not pre_tokenizer or any(
            special in text or special in normalized for special in self.added
        ):
            return [], len(self.tokenizer.encode(text, add_special_tokens=False))
        return [
            pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
        ], 0

    def merged_count(self, pre_tokens: list[str]) -> int:
        """Count the tokens produced by encoding the pre-tokens."""
        return sum(map(len, map(self.tokenizer.model.tokenize, pre_tokens)))


Vocabulary = SentencePieceVocabulary | JsonVocabulary


def find_whole_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token as a standalone pre-token."""
    return frozenset(
        string
        for string in vocabulary.strings()
        if vocabulary.merged_count([string]) == 1
    )


def _count_tokens_per_text(
    vocabulary: Vocabulary, whole_tokens: frozenset[str], texts: list[bytes]
) -> Iterator[tuple[int, int]]:
    for text in texts:
        pre_tokens, extra_count = vocabulary.split(decode(text))
        misses = list(filterfalse(whole_tokens.__contains__, pre_tokens))
        whole_count = len(pre_tokens) - len(misses)
        batches = (
            misses[start : start + _MERGE_BATCH_SIZE]
            for start in range(0, len(misses), _MERGE_BATCH_SIZE)
        )
        yield whole_count + sum(
            map(vocabulary.merged_count, batches)
        ) + extra_count, whole_count


def count_tokens(
    documents: DataFrame, tokenizer_file: str, *, text: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `n_whole_tokens`, the number of tokens counted by the fast path.

    The file must be a SentencePiece `.model` or a `tokenizers` `.json`. Counts match the corresponding library's,
    without BOS/EOS tokens, truncation or padding. Null or empty texts have zero tokens.
    """
    vocabulary_cls = (
        SentencePieceVocabulary if tokenizer_file.endswith(".model") else JsonVocabulary
    )
    content = read_tokenizer_file(tokenizer_file)
    whole_tokens = find_whole_tokens(vocabulary_cls(content))
    schema = "n_tokens long, n_whole_tokens long"
    return annotate(
        documents,
        text,
        schema,
        lambda: partial(_count_tokens_per_text, vocabulary_cls(content), whole_tokens),
    )
