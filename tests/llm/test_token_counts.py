"""Tests that token counts computed with the whole-token fast path match the tokenizer libraries."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from loanloom.llm.jobs import COUNTING_TOKENIZER
from loanloom.llm.token_counts import JsonVocabulary, count_tokens, find_whole_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    records,
)


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_tokenizer_library(spark, tokenizer_dir, name):
    rng, path = Random(1), f"{tokenizer_dir}/{name}"
    parts = [
        *"a.;'7é▁\t\n\r\xa0\x00ﬁ東📱",
        " ",
        " ",
        " " * 17,
        " the",
        " house",
        "ing",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)
    ] + EDGE_CASE_TEXTS[1:]
    if name == COUNTING_TOKENIZER:
        expected = SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    else:
        tokenizer = Tokenizer.from_file(path)
        expected = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    results = records(
        count_tokens(documents(spark, [*texts, "the house is zxqy"]), path)
    )
    assert [row["n_tokens"] for row in results[:-1]] == list(map(len, expected))
    assert results[-1]["n_whole_tokens"] == 3


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert find_whole_tokens(JsonVocabulary(tokenizer.to_str().encode())) == set(
        vocabulary
    ) - {"abc"}


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer_dir):
    results = records(
        count_tokens(make_edge_case_documents(spark, "n_tokens"), COUNTING_TOKENIZER)
    )
    assert [results[i]["n_tokens"] for i in (0, 1, 3, 4, 7, 9)] == [
        0,
        0,
        1,
        1,
        90_001,
        2,
    ]
    assert count_tokens(documents(spark, []), COUNTING_TOKENIZER).isEmpty()
