"""Tests of the jobs on the sample tables, validated against labels, reference libraries and the source texts."""

import html
import re
from hashlib import sha256
from struct import pack
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanloom.llm import jobs
from loanloom.llm.pii import find_pattern_spans
from tests.llm.support import records


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def read_column(input_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def test_license_scan_finds_declared_licenses(spark, folder):
    markers = {
        "MIT L": "mit",
        "Apache L": "apache",
        "GNU G": "gpl",
        "CC BY-NC": "cc-by-nc",
        "All rights": "proprietary",
    }
    texts = read_column(folder, "documents", "text").values()
    expected = [
        sorted(family for marker, family in markers.items() if marker in text)
        for text in texts
    ]
    assert [
        row["licenses"] for row in records(jobs.license_scan(spark, folder))
    ] == expected and any(expected)


def test_decontamination_flags_documents_containing_benchmark_items(spark, folder):
    texts, items = (
        read_column(folder, table_name, "text").values()
        for table_name in ("documents", "benchmark")
    )
    expected = [any(item in text for item in items) for text in texts]
    assert [
        row["contaminated"]
        for row in records(jobs.benchmark_decontamination(spark, folder))
    ] == expected


def test_sequence_packing_preserves_tokens_with_minimal_padding(
    spark, folder, tokenizer_dir
):
    pieces = jobs.sequence_packing(spark, folder).toArrow().to_pandas()
    by_document = pieces.groupby("doc_id")
    by_sequence = pieces.groupby("sequence_id")
    assert by_document.length.sum().equals(by_document.doc_tokens.max())
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}")
    texts = read_column(folder, "documents", "text")
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == crc32(
            pack(f"<{piece.length}I", *ids[piece.doc_id][piece.start :][: piece.length])
        )
    assert (
        0
        <= (by_sequence.context_size.max() - by_sequence.length.sum()).sum()
        < jobs.CONTEXT_LIMIT
    )


def test_quality_accuracy_on_held_out_labels(spark, folder):
    labels = {
        doc_id: label
        for doc_id, label in read_column(folder, "labels", "quality").items()
        if crc32(b"%d" % doc_id) % 5 == 0
    }
    predictions = {
        row["doc_id"]: row["keep"]
        for row in records(jobs.quality_grades(spark, folder))
    }
    assert sum(
        predictions[doc_id] == label for doc_id, label in labels.items()
    ) >= 0.97 * len(labels)


def test_pii_counts_and_checksums_match_source_text(spark, folder):
    for row, text in zip(
        records(jobs.personal_data(spark, folder)),
        read_column(folder, "documents", "text").values(),
    ):
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in find_pattern_spans(text)
        )
        assert row["base_sha256"] == sha256(serialized.encode()).hexdigest() and row[
            "spans"
        ].startswith(serialized)
        assert row["n_email"] == text.count("@") and row["spans"].count(
            "secret"
        ) == text.lower().count("token = ")
        assert "name" not in row["spans"]


def test_token_counts_match_sentencepiece(spark, folder, tokenizer_dir):
    tokenizer = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{jobs.COUNTING_TOKENIZER}"
    )
    for row, text in zip(
        records(jobs.token_counts(spark, folder)),
        read_column(folder, "documents", "text").values(),
    ):
        num_tokens = len(tokenizer.encode(text))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(text.encode()),
            num_tokens,
            num_tokens > 4096,
        )


def test_html_extraction_returns_article_text(spark, folder):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    results = records(jobs.html_extraction(spark, folder), "page_id")
    assert [row["text"] for row in results] == list(
        map(extract_article, read_column(folder, "pages", "html").values())
    )
    assert all(row["n_chars"] == len(row["text"]) for row in results)


def test_toxicity_f1_on_held_out_labels(spark, folder):
    labels = read_column(folder, "labels", "toxic")
    scored = records(jobs.toxicity_scores(spark, folder))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in scored
    )
    outcomes = [
        (row["predicted"], labels.get(row["doc_id"]))
        for row in scored
        if row["held_out"]
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.75
