"""Tests for PII patterns, the CRF tagger and redaction. All names, addresses, numbers and passwords are synthetic."""

import re
import sysconfig
import tracemalloc
from dataclasses import replace
from itertools import product
from pathlib import Path
from pydoc_data.topics import topics
from random import Random

import numpy as np
import pytest

from loanloom.llm.crf import Span, calibrate, fit_tagger, propagate_beliefs
from loanloom.llm.fitting import softmax
from loanloom.llm.pii import (
    find_personal_data,
    find_pattern_spans,
    redact,
    redact_personal_data,
)
from loanloom.llm.pii_examples import generate_annotated_examples
from loanloom.llm.token_features import TokenFeaturizer
from tests.llm.sentences import SENTENCES_WITH_NAMES, SENTENCES_WITHOUT_NAMES
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_prose,
    records,
)


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid_card_number(digits: list[int]) -> bool:
        doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in "0123456789"]

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: is_valid_card_number(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def entities(tagger, text: str) -> list[str]:
    return [text[start:end] for _, start, end in next(tagger.start()([text]))]


def test_patterns_match_reference_implementation():
    rng, seen_kinds = Random(1), set()
    parts = [
        *"a@.. -+(_é٣",
        "x@b.c",
        "1.2.",
        "255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 555",
        "0100",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert (spans := find_pattern_spans(text)) == find_reference_spans(text)
        seen_kinds.update(span.kind for span in spans)
    assert len(seen_kinds) == 4


def test_patterns_do_not_hang_or_overflow_on_long_character_runs():
    assert find_pattern_spans("a" * 10**6 + " @ " + "9" * 10**6 + ".1.1.1") == []
    assert find_pattern_spans("0" * 9000 + "1.2.3.4") == [("ip", 0, 9007)]


def test_finds_held_out_entities_and_skip_edges_improve_recall(tagger):
    texts, gold_spans = zip(*generate_annotated_examples(300, seed=2))

    def compute_precision_recall(model) -> tuple[float, float]:
        predicted = list(model.start()(texts))
        true_positives = sum(
            len(set(spans) & set(expected))
            for spans, expected in zip(predicted, gold_spans)
        )
        return true_positives / sum(map(len, predicted)), true_positives / sum(
            map(len, gold_spans)
        )

    precision, recall = compute_precision_recall(tagger)
    linear_chain_tagger = replace(
        tagger, potentials=tagger.potentials * np.float32([1, 0, 0])[:, None, None]
    )
    assert (
        precision > 0.97
        and recall > 0.85
        and compute_precision_recall(linear_chain_tagger)[1] < recall - 0.2
    )


def test_label_propagates_to_distant_and_similar_mentions_within_document_only(tagger):
    ambiguous_text = (
        f"Okafor arrived late. {generate_prose(Random(3), 300)} We saw the Okafors in Lisbon"
        + ", and Okafor left" * 20
    )
    assert entities(tagger, ambiguous_text) == []
    assert entities(tagger, ambiguous_text + " as Dr. Okafor does.") == [
        "Okafor",
        "Okafors",
        *["Okafor"] * 21,
    ]
    assert list(tagger.start()(["Dear Okafor,", ambiguous_text, "Dr."]))[1:] == [[], []]


def test_detects_and_redacts_pii_spans(spark, tagger):
    text = "📱 My name is Maria Keller, mail mk@example.com from 10.0.0.1 with password=a1b2c3d4e5 or 4111111111111111."
    docs_df = documents(spark, [text])
    detected = [
        (kind, text[start:end])
        for kind, start, end in find_personal_data(docs_df, tagger).first().spans
    ]
    assert detected == [
        *[
            ("email", "mk@example.com"),
            ("ip", "10.0.0.1"),
            ("card", "4111111111111111"),
        ],
        *[("name", "Maria Keller"), ("secret", "a1b2c3d4e5")],
    ]
    redacted = redact_personal_data(docs_df, tagger).first().text
    assert (
        redacted
        == "📱 My name is <NAME>, mail <EMAIL> from <IP> with password=<SECRET> or <CARD>."
    )
    assert (
        redact("abcdefg", [Span("ip", 2, 6), Span("card", 3, 4), Span("phone", 1, 4)])
        == "a<PHONE>g"
    )


def test_handles_edge_case_rows_and_empty_input(spark, tagger):
    edge_case_df = make_edge_case_documents(spark, "spans")
    assert [
        row["spans"] for row in records(find_personal_data(edge_case_df, tagger))
    ] == [[]] * 10
    assert records(redact_personal_data(edge_case_df, tagger)) == records(edge_case_df)
    assert find_personal_data(documents(spark, []), tagger).isEmpty()


def test_finds_full_names_in_handwritten_sentences(tagger):
    expected = [re.findall(r"\[(.*?)]", sentence) for sentence in SENTENCES_WITH_NAMES]
    predicted = [
        entities(tagger, re.sub("[][]", "", sentence))
        for sentence in SENTENCES_WITH_NAMES
    ]
    true_positives = sum(
        len(set(names) & set(spans)) for names, spans in zip(expected, predicted)
    )
    assert predicted[:2] == [["John Smith", "Angela Merkel"], ["O'Brien"]]
    assert true_positives >= 0.9 * sum(
        map(len, expected)
    ) and true_positives >= 0.95 * sum(map(len, predicted))
    assert [
        name
        for sentence in SENTENCES_WITHOUT_NAMES
        for name in entities(tagger, sentence)
    ] == []


def test_false_positive_rate_is_low_on_unseen_english_and_code(tagger):
    stdlib_dir = Path(sysconfig.get_path("stdlib"))
    sources = [
        path.read_text("utf-8")
        for name in ("asyncio", "importlib")
        for path in (stdlib_dir / name).glob("*.py")
    ]
    code_pages = [
        source[offset : offset + 3000]
        for source in sources
        for offset in range(0, len(source), 3000)
    ]
    english_pages = [page for page in topics.values() if "Von Neumann" not in page]
    for pages in (english_pages, code_pages):
        assert sum(map(bool, tagger.start()(pages))) < 0.01 * len(pages)


def test_calibration_picks_lowest_threshold_meeting_target_rate(tagger):
    pages = ["Dr. Okafor left.", "My name is Maria Keller.", "Nothing here."]
    span_counts = [
        list(map(len, calibrate(tagger, pages, rate).start()(pages)))
        for rate in (0, 0.4, 0.7)
    ]
    assert span_counts == [[0, 0, 0], [0, 1, 0], [1, 1, 0]]


@pytest.mark.parametrize(
    ("text", "edges", "tolerance"),
    [
        ("Ada Okafor and Okafor", [[(0, 1)], [(1, 2)], []], 1e-5),
        ("Ada Okafor and Okafors Mill", [[(0, 1), (2, 3)], [], [(1, 2)]], 1e-5),
        ("Ada Okafor and Ada Okafor", [[(0, 1), (2, 3)], [(0, 2), (1, 3)], []], 0.01),
    ],
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_loops(
    tagger, text, edges, tolerance
):
    tokens = TokenFeaturizer(tagger.lexicon).read([text])
    rng = np.random.default_rng(1)
    unary = rng.normal(size=(5, len(tokens.positions)))
    potentials = rng.normal(0, 0.5, (3, 5, 5))
    potentials[1:] += potentials[1:].transpose(0, 2, 1)
    marginals = np.zeros_like(unary)
    for labels in product(range(5), repeat=unary.shape[1]):
        pairwise = sum(
            potentials[kind, labels[a], labels[b]]
            for kind in range(3)
            for a, b in edges[kind]
        )
        marginals[labels, range(len(labels))] += np.exp(
            pairwise + unary[labels, range(len(labels))].sum()
        )
    beliefs, _ = propagate_beliefs(tokens, unary, potentials)
    assert softmax(beliefs, axis=0) == pytest.approx(
        marginals / marginals.sum(0), abs=tolerance
    )


def test_begin_labels_separate_adjacent_entities():
    text = "to Ada Okafor Ben Keller today"
    custom_tagger = fit_tagger(
        [(text, [Span("name", 3, 13), Span("name", 14, 24)])] * 9
    )
    assert entities(custom_tagger, text) == ["Ada Okafor", "Ben Keller"]


def test_tags_entire_large_text_with_bounded_memory(tagger):
    text = (
        "Dr. Okafor said so. "
        + (generate_prose(Random(4), 400) + " ") * 100
        + "Then we saw Okafor."
    )
    tracemalloc.start()
    detected, (_, peak_bytes) = entities(tagger, text), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        detected == ["Okafor"] * 2 and len(text) > 2e6 and peak_bytes < 20 * len(text)
    )
