"""Load tokenizer files and encode texts as token ids."""

import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanloom.llm.batches import decode, iter_slices

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Yields the serialized token ids of each UTF-8 text in an array.
BatchEncoder = Callable[[pa.Array], Iterator[bytes]]

_LATIN_LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)
_PLAIN_WORD_PATTERN = f"^(?P<letters>[{_LATIN_LETTERS}]+)(?P<rest>[.,;:!?#$%&*]*)$"
_PROBE_TEXT = (
    "It's  the\tCAFÉ's naïve Straße,\r\nÉté... 3.14 é ́x 東京 don't!! (a-b) ΟΔΟΣ end. "
)


def read_tokenizer_file(path: str) -> bytes:
    """Return the contents of a tokenizer file. Relative paths are resolved against `TOKENIZER_DIR`, if set.

    The contents are sent to the tasks, so the file only needs to exist on the driver.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def id_bytes(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    for text in texts.view(pa.binary()):
        yield id_bytes(
            tokenizer.encode(decode(text.as_py()), add_special_tokens=False).ids
        )


def _encode_distinct(encode: BatchEncoder, texts: pa.Array) -> pa.Array:
    dict_array = texts.dictionary_encode()
    return pa.array(list(encode(dict_array.dictionary)), pa.binary()).take(
        dict_array.indices
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Return each text as a list of word indices, and the dictionary of distinct words."""
    words = pc.ascii_split_whitespace(texts.view(pa.string()))
    dict_array = words.flatten().dictionary_encode()
    return (
        pa.ListArray.from_arrays(words.offsets, dict_array.indices),
        dict_array.dictionary,
    )


class _WordEncoder:
    """Encodes each distinct word in a batch only once. Valid only for tokenizers that discard whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LATIN_LETTERS
        }

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        word_indices, words = _dictionary_encode_words(texts)
        pa.default_memory_pool().release_unused()
        word_token_ids = self._encode_words(words)
        for chunk in (word_indices[row_slice] for row_slice in iter_slices(texts)):
            offsets = pc.subtract(chunk.offsets, chunk.offsets[0])
            yield from pc.binary_join(
                pa.ListArray.from_arrays(offsets, word_token_ids.take(chunk.flatten())),
                b"",
            ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. A run of Latin letters is one pre-token, so it skips the slow normalizer and pre-tokenizer."""
        letters, suffixes = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        normalized = " ".join(
            letters.fill_null("").to_numpy(zero_copy_only=False)
        ).translate(self.spelling)
        letter_ids = _encode_distinct(
            self._merge, pc.split_pattern(pa.array([normalized]), " ").flatten()
        )
        remainder_ids = _encode_distinct(
            partial(_encode_with_tokenizer, self.tokenizer),
            pc.coalesce(suffixes, words),
        )
        return pc.binary_join_element_wise(letter_ids, remainder_ids, b"")

    def _merge(self, pre_tokens: pa.Array) -> Iterator[bytes]:
        tokenized = map(
            self.tokenizer.model.tokenize, pre_tokens.to_numpy(zero_copy_only=False)
        )
        return (id_bytes([token.id for token in tokens]) for tokens in tokenized)

    def _as_the_model_sees(self, letter: str) -> str:
        normalized = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(
            piece
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )


def build_text_encoder(content: bytes) -> BatchEncoder:
    """Build a batch encoder from a JSON tokenizer definition. No special tokens are added.

    Tokenizers with an end-of-word suffix encode each distinct word once, provided that this matches the library's
    output on a probe text. All others encode whole texts.
    """
    tokenizer = load_tokenizer(content)
    if (
        getattr(tokenizer.model, "end_of_word_suffix", None)
        and tokenizer.normalizer
        and tokenizer.pre_tokenizer
    ):
        word_encoder = _WordEncoder(tokenizer)
        probe = pa.array([_PROBE_TEXT.encode()])
        if list(word_encoder.encode(probe)) == list(
            _encode_with_tokenizer(tokenizer, probe)
        ):
            return word_encoder.encode
    return partial(_encode_with_tokenizer, tokenizer)
