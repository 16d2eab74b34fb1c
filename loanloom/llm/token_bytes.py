"""Tokenizers whose tokens map losslessly to the input bytes and never merge a word with the following space."""

import json
import re
from collections.abc import Callable
from functools import cache, partial

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from loanloom.llm.token_counts import SentencePieceVocabulary
from loanloom.llm.tokenization import load_tokenizer, read_tokenizer_file

# Encodes a text that starts with a space into token ids. Special token strings are treated as plain text.
SpacedTextEncoder = Callable[[str], list[int]]

# The byte-level pre-tokenization pattern, and the bytes that byte-level vocabularies represent without remapping.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Matches short texts whose characters have the same character class in every Unicode version.
_SHORT_LATIN_PATTERN = re.compile("[\0-\u024f\u2010-\u2027]{0,4096}")


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the `tokenizers` JSON format. `spellings` maps token ids to their bytes."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                "the tokenizer must be a plain byte-level one, which leaves its text unchanged"
            )
        remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(remapped_bytes)
        }
        token_bytes = [None] * (max(model["vocab"].values()) + 1)
        for token, token_id in model["vocab"].items():
            token_bytes[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        self.content = json.dumps(config | {"added_tokens": []}).encode()
        self.spellings = pa.array(token_bytes, pa.binary())
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        self._ranked = (
            len(merge_ids) + 256
            if merge_ids == list(range(256, len(merge_ids) + 256))
            else 0
        )

    def start(self) -> SpacedTextEncoder:
        """Build an encoder. If ids equal merge ranks, short Latin texts use `tiktoken`, as it is much faster."""
        get_tokenizer = cache(partial(load_tokenizer, self.content))

        def encode_hf(text: str) -> list[int]:
            return get_tokenizer().encode(text, add_special_tokens=False).ids

        if not self._ranked:
            return encode_hf
        ranks = {
            token: rank
            for rank, token in enumerate(self.spellings[: self._ranked].to_pylist())
        }
        encode_tiktoken = Encoding(
            "ranked", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        return lambda text: (
            encode_tiktoken(text)
            if _SHORT_LATIN_PATTERN.fullmatch(text)
            else encode_hf(text)
        )


class SentencePieceTokenizer:
    """A SentencePiece tokenizer. `spellings` maps token ids to their bytes."""

    def __init__(self, content: bytes):
        vocabulary = SentencePieceVocabulary(content)
        # Called for validation: raises if the model alters its input text or has tokens that span words.
        vocabulary.strings()
        model = vocabulary.model

        def id_to_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        self.content = content
        self.spellings = pa.array(map(id_to_bytes, range(len(model))), pa.binary())

    def start(self) -> SpacedTextEncoder:
        """Build an encoder. It strips the leading space because SentencePiece adds its own."""
        model = SentencePieceProcessor(model_proto=self.content)
        return lambda text: model.encode(text[1:])


ByteMappedTokenizer = ByteLevelTokenizer | SentencePieceTokenizer


def read_tokenizer(name: str) -> ByteMappedTokenizer:
    """Load a SentencePiece `.model` or byte-level `.json` tokenizer. Raises if it alters text or merges words."""
    return (SentencePieceTokenizer if name.endswith(".model") else ByteLevelTokenizer)(
        read_tokenizer_file(name)
    )
