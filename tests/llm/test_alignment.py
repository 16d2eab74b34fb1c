"""Test token alignments and link counts against a Python reference that runs the tokenizer libraries on full texts."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanloom.llm import jobs
from loanloom.llm.alignment import align_tokens
from loanloom.llm.token_bytes import read_tokenizer
from loanloom.llm.token_links import count_links, build_identity_map, score_links
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_prose,
    records,
    table,
)
from tests.support.results import rows

SCORE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@pytest.fixture(scope="module")
def pair(tokenizer_dir):
    return tuple(map(read_tokenizer, jobs.ALIGNED_TOKENIZERS))


@pytest.fixture(scope="module")
def plain_groups(tokenizer_dir):
    tokenizer_a = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.ALIGNED_TOKENIZERS[0]}")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{jobs.ALIGNED_TOKENIZERS[1]}"
    )

    def get_token_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        if (
            not text
            or b"".join(map(get_token_bytes, b_ids := tokenizer_b.encode(text)))
            != f" {text}".encode()
        ):
            return []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        # A byte-level token has one character per byte, so its length equals its byte count.
        a_ids_by_end = dict(zip(accumulate(map(len, encoded.tokens)), encoded.ids))
        b_ids_by_end = dict(
            zip(accumulate(len(get_token_bytes(token_id)) for token_id in b_ids), b_ids)
        )
        groups = [([], [])]
        for end in sorted({*a_ids_by_end, *b_ids_by_end}):
            for side, ids_by_end in zip(groups[-1], (a_ids_by_end, b_ids_by_end)):
                side += [ids_by_end[end]] if end in ids_by_end else []
            if end in a_ids_by_end and end in b_ids_by_end:
                groups.append(([], []))
        return groups[:-1]

    return compute_groups


def written(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def compute_reference_scores(alignments: list) -> tuple[list[tuple], Counter]:
    links_per_doc = [Counter() for _ in alignments]
    for doc_links, groups in zip(links_per_doc, alignments):
        for left, right in groups:
            doc_links.update(
                {
                    (a, b): m * n
                    for a, m in Counter(left).items()
                    for b, n in Counter(right).items()
                }
            )
    counts = Counter(link for doc_links in links_per_doc for link in doc_links)
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    scores = [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            doc_links.total(),
            sum(
                n
                for link, n in doc_links.items()
                if counts[link] == max_counts[link[0]]
            ),
            sum(n * counts[link] for link, n in doc_links.items()),
        )
        for doc_links, groups in zip(links_per_doc, alignments)
    ]
    return scores, counts


def make_edge_case_texts() -> list[str]:
    rng = Random(1)
    separators = " " * 12 + "\n\t\r\x00\x1c\x85\xa0\u2003\u2028\u3000\ufeff"
    fragments = [*separators, *"\ufffd.'’é東📱я1", "the", "'s", "<|endoftext|>", "<s>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    return (
        texts
        + [generate_prose(rng, 5) for _ in range(30)]
        + ["a▁b c", "▁", " ", "a ", "<0x41> <unk>", "ab" * 3000]
    )


@pytest.mark.parametrize("most_broadcast", [10**6, 40])
def test_groups_counts_and_scores_match_reference(
    spark, workspace, pair, plain_groups, most_broadcast
):
    texts = make_edge_case_texts()
    identity_map = build_identity_map(*pair)
    alignments = list(map(plain_groups, texts))
    expected_scores, expected_counts = compute_reference_scores(alignments)
    aligned_df = workspace.materialize(align_tokens(documents(spark, texts), *pair))
    link_counts = count_links(aligned_df, identity_map)
    assert rows(link_counts) == sorted(
        (a, b, identity_map[a] == b, count) for (a, b), count in expected_counts.items()
    )
    scored_rows = records(
        score_links(
            aligned_df, link_counts, identity_map, most_broadcast=most_broadcast
        )
    )
    assert [row["groups"] for row in scored_rows] == list(map(written, alignments))
    assert [
        tuple(map(row.get, SCORE_COLUMNS)) for row in scored_rows
    ] == expected_scores


def test_identity_map_pairs_tokens_with_identical_bytes(pair, plain_groups):
    identity_map = build_identity_map(*pair)
    for (a,), (b,) in plain_groups("the house.\n"):
        assert identity_map[a] == b
    a_bytes, b_bytes = (tokenizer.spellings.to_pylist() for tokenizer in pair)
    assert (
        {b_bytes[token_id] for token_id in identity_map if token_id >= 0}
        == set(a_bytes) & set(b_bytes)
        != set(a_bytes)
    )


def test_handles_large_group_and_identity_link_in_many_to_many_group(spark):
    def encode_side(ids: list[int], ends: list[int]) -> tuple[bytes, bytes]:
        return np.array(ids, "<u4").tobytes(), bytes(ends)

    large_group = (
        *encode_side([0, 1] * 50_000, [0] * 99_999 + [1]),
        *encode_side([5] * 100_000, [0] * 99_999 + [1]),
    )
    mixed_groups = (
        *encode_side([0, 0, 1], [1, 0, 1]),
        *encode_side([5, 5, 6], [1, 0, 1]),
    )
    schema = "doc_id long, a_ids binary, a_ends binary, b_ids binary, b_ends binary"
    aligned_df = table(spark, schema, [(0, *large_group), (1, *mixed_groups)])
    identity_map = np.array([5, -1])
    link_counts = count_links(aligned_df, identity_map)
    assert rows(link_counts) == [
        (0, 5, True, 2),
        (0, 6, False, 1),
        (1, 5, False, 2),
        (1, 6, False, 1),
    ]
    assert rows(score_links(aligned_df, link_counts, identity_map)) == [
        (0, 10**10, 10**10, 2 * 10**10),
        (1, 5, 3, 8),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, workspace, pair, plain_groups):
    edge_case_df = make_edge_case_documents(
        spark, "a_ids", "groups", "n_best", "pair", "links", "_salt"
    )
    identity_map = build_identity_map(*pair)
    aligned_df = workspace.materialize(align_tokens(edge_case_df, *pair))
    scored_rows = records(
        score_links(
            aligned_df,
            count_links(aligned_df, identity_map),
            identity_map,
            most_broadcast=0,
        )
    )
    expected_scores, _ = compute_reference_scores(
        [plain_groups(row["text"]) for row in records(edge_case_df)]
    )
    assert [
        tuple(map(row.get, SCORE_COLUMNS)) for row in scored_rows
    ] == expected_scores and expected_scores[:2] == [(0,) * 6] * 2
    assert all(
        row["pair"] == row["_salt"] == row["dotted.name"] == "extra"
        for row in scored_rows
    )
    for texts in ([], [None]):
        no_tokens_df = align_tokens(documents(spark, texts), *pair)
        assert rows(
            score_links(
                no_tokens_df, count_links(no_tokens_df, identity_map), identity_map
            ),
            *SCORE_COLUMNS,
        ) == [(0,) * 6] * len(texts)


def test_rejects_lossy_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(jobs.PACKING_TOKENIZER)


def test_job_matches_reference(spark, data_dir, plain_groups):
    texts = (
        pq.read_table(data_dir / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    alignments = list(map(plain_groups, texts))
    result = records(jobs.token_alignment(spark, str(data_dir / "sf0.001")))
    assert [
        tuple(map(row.get, SCORE_COLUMNS)) for row in result
    ] == compute_reference_scores(alignments)[0]
    assert [row["groups_sha256"] for row in result] == [
        sha256(written(g).encode()).hexdigest() for g in alignments
    ]
