"""Tests that sequence packing preserves every document's tokens and minimizes padding."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanloom.llm.jobs import PACKING_TOKENIZER
from loanloom.llm.packing import (
    PackingLayout,
    assemble_sequences,
    attention_cost,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from loanloom.llm.tokenization import id_bytes, read_tokenizer_file, build_text_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_prose,
    records,
    table,
)

TIERS = (16, 32, 64, 128)


@settings(deadline=None)
@given(st.lists(st.integers(1, TIERS[-1])))
def test_packs_each_token_once_with_at_most_one_padded_sequence(lengths):
    packed, num_padded = [], 0
    for size, sequences in pack_tiers(lengths, TIERS).items():
        for sequence in sequences:
            tokens = [
                (piece.window, piece.skip + i)
                for piece in sequence
                for i in range(piece.length)
            ]
            assert len(tokens) <= size and size == min(
                tier for tier in TIERS if tier >= sequence[0].length
            )
            packed = packed + tokens
            num_padded = num_padded + (len(tokens) < size)
    assert num_padded <= 1 and sorted(packed) == [
        (row, i) for row, length in enumerate(lengths) for i in range(length)
    ]


def test_fills_remaining_capacity_from_shorter_tiers_before_splitting():
    packed = pack_tiers([100, 20, 8, 40, 30], TIERS)
    lengths = {
        size: [[piece.length for piece in pieces] for pieces in packed[size]]
        for size in TIERS
    }
    assert lengths == {128: [[100, 20, 8]], 64: [[40, 24]], 32: [], 16: [[6]]}


def test_attention_cost_is_balanced_across_ranks_in_each_step():
    rng = Random(1)
    sequences = pack_tiers([rng.randint(1, 128) for _ in range(3000)], [128])[128]
    for step in list(balance_steps(sequences, ranks=4, per_rank=2))[:-2]:
        loads = [
            sum(
                attention_cost(sequence)
                for rank, sequence in step
                if rank == target_rank
            )
            for target_rank in range(4)
        ]
        assert max(loads) < 1.03 * min(loads)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    parts = [
        *"aAéÉßÿµİΣς's.,!&7-_ \t\n\x1c\x85\xa0́ 東📱\x00",
        "the",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)
    ] + EDGE_CASE_TEXTS[1:6]
    encoded = build_text_encoder(read_tokenizer_file(name))(
        pa.array([text.encode() for text in texts])
    )
    assert list(encoded) == [
        id_bytes(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]


def test_documents_and_sequences_can_be_reassembled(spark, tokenizer_dir):
    rng = Random(3)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}")
    texts = [
        generate_prose(rng, rng.choice([1, 1, 2, 3, 30])) for _ in range(200)
    ] + EDGE_CASE_TEXTS[:6]

    def pack(df):
        return pack_documents(
            df, PACKING_TOKENIZER, 2, PackingLayout(TIERS, 2, 128), shard_bytes=50_000
        )

    pieces = records(pack(documents(spark, texts)))
    by_document = defaultdict(bytes)
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] * 4 == len(by_document[piece["doc_id"]]) and piece[
            "length"
        ] * 4 == len(piece["ids"])
        by_document[piece["doc_id"]] += piece["ids"]
        by_sequence[piece["sequence_id"]].append(
            (piece["offset"], piece["length"], piece["ids"])
        )
    expected = (
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    )
    assert by_document == dict(enumerate(map(id_bytes, expected)))
    assert all(
        piece["doc_tokens"] * 4 == len(by_document[piece["doc_id"]]) for piece in pieces
    )

    sequences = records(
        assemble_sequences(pack(documents(spark, texts).repartition(3)), pad_id=0),
        "sequence_id",
    )
    assert (
        len(sequences) == len(by_sequence)
        and sum(row["n_tokens"] < row["context_size"] for row in sequences) <= 3
    )
    for row in sequences:
        offsets, lengths, ids = zip(*sorted(by_sequence[row["sequence_id"]]))
        assert row["offsets"] == list(offsets) == [0, *accumulate(lengths[:-1])]
        assert row["ids"] == b"".join(ids).ljust(4 * row["context_size"], b"\0")


@pytest.mark.parametrize("repeated_id", [-1, None])
def test_heavily_duplicated_row_does_not_skew_shards(spark, tokenizer_dir, repeated_id):
    rng = Random(4)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}")
    rows = [(doc_id, generate_prose(rng, 2)) for doc_id in range(1500)] + [
        (repeated_id, generate_prose(rng, 2))
    ] * 1500
    docs_df = table(spark, "doc_id long, text string", rows)
    expected = Counter()
    for doc_id, text in rows:
        expected[doc_id] += (
            len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
        )

    def pack(df):
        pieces = records(
            pack_documents(
                df,
                PACKING_TOKENIZER,
                2,
                PackingLayout(TIERS, 2, 128),
                shard_bytes=50_000,
            )
        )
        return sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))

    pieces = pack(docs_df)
    by_document = Counter()
    by_shard = Counter()
    for piece in pieces:
        by_document[piece["doc_id"]] += piece["length"]
        by_shard[piece["sequence_id"] >> 32] += piece["length"]
    assert by_document == expected
    assert len(by_shard) > 10 and max(by_shard.values()) < 1.5 * min(by_shard.values())
    assert pack(docs_df.repartition(5)) == pieces


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer_dir):
    pieces = records(
        pack_documents(
            make_edge_case_documents(spark, "start", "ids", "shard"),
            PACKING_TOKENIZER,
            2,
        )
    )
    token_counts = {
        doc_id: sum(row["length"] for row in pieces if row["doc_id"] == doc_id)
        for doc_id in (0, 1, 3, 6, None)
    }
    assert token_counts == {0: 1, 1: 1, 3: 4, 6: 90_001, None: 3}
    assert pack_documents(documents(spark, []), PACKING_TOKENIZER, 2).isEmpty()
    with pytest.raises(ValueError, match="ascending"):
        PackingLayout(tiers=(64, 32))
