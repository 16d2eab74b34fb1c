"""Test the containment search against a brute-force comparison of every benchmark item with every document."""

import unicodedata
from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from loanloom.llm import decontamination, lookups
from loanloom.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    signature_length,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    records,
    table,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"

UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
WORD_PATTERN = regex.compile(
    rf"[{UNSPACED_SCRIPTS}]|(?:(?![{UNSPACED_SCRIPTS}])[\p{{L}}\p{{M}}\p{{N}}])+"
)


def compute_reference_matches(texts: list[str], items: list[str]) -> list[list[dict]]:
    def tokenize(text: str) -> list[str]:
        return WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())

    def get_ngrams(tokens: list[str], n: int) -> set:
        return set(zip(*(tokens[offset:] for offset in range(n))))

    item_sets = [get_ngrams(item, min(5, len(item))) for item in map(tokenize, items)]
    text_sets = (
        set().union(*(get_ngrams(text, n) for n in range(1, 6)))
        for text in map(tokenize, texts)
    )
    scores = (
        [len(item_ngrams & text_ngrams) / len(item_ngrams) for item_ngrams in item_sets]
        for text_ngrams in text_sets
    )
    return [
        [
            {"item_id": item_id, "containment": score}
            for item_id, score in enumerate(row)
            if score >= 0.8
        ]
        for row in scores
    ]


def collect_matches(
    spark, texts: list[str], items: list[str], **search_options
) -> list[list[dict]]:
    matches_df = find_benchmark_items(
        documents(spark, texts),
        table(spark, ITEMS_SCHEMA, enumerate(items)),
        **search_options,
    )
    return [row["matches"] for row in records(matches_df)]


@pytest.mark.parametrize(
    ("most_filter_cells", "most_broadcast"), [(2**16, 10**6), (1, 0)]
)
def test_matches_equal_exact_containment(
    spark, monkeypatch, most_filter_cells, most_broadcast
):
    rng = Random(1)
    items = [
        " ".join(generate_words(rng, length))
        for length in (5, 6, 9, 14, 29, 54, 120, 700, 1, 2, 3, 4, 20, 36)
    ]
    texts = []
    for item in items:
        for num_filler_words in (0, 30, 20_000):
            for num_dropped_words in (
                0,
                1,
                (len(item.split()) - 4) // 5,
                len(item.split()) // 4,
            ):
                perturbed_item = "!! ".join(item.upper().split()[num_dropped_words:])
                texts.append(
                    " ".join(
                        [
                            *generate_words(
                                rng,
                                num_filler_words // (1 + 20 * abs(num_dropped_words)),
                            ),
                            perturbed_item,
                            "end",
                        ]
                    )
                )
    expected = compute_reference_matches(texts, items)
    monkeypatch.setattr(lookups, "MOST_BROADCAST", most_broadcast)
    assert (
        collect_matches(spark, texts, items, most_filter_cells=most_filter_cells)
        == expected
    )
    assert [] in expected and [{"item_id": 2, "containment": 0.8}] in expected


def test_handles_short_items_unicode_punctuation_and_unspaced_scripts(spark):
    items = [
        *("Photosynthesis", "Moby Dick", "capital of Peru", "Who wrote Moby Dick?"),
        *(
            'It\'s six words long - "really"',
            "日本で一番高い山は何ですか。",
            "ﬁnal Ｑ１ café",
            "เมืองหลวงของไทย",
        ),
    ]
    cases = {
        "A quiz asked: “Who wrote Moby‑Dick?” Nobody knew.": [1, 3],
        "Who wrote about Dick Moby, and the photosynthesised capital of Perugia?": [],
        "PHOTOSYNTHESIS—the «capital\xa0of Peru»": [0, 2],
        "She said ‘it’s six words long – “really”’ and left.": [4],
        "昨日のクイズで日本で一番高い山は何ですかと聞かれた。": [5],
        "日本で一番長い川は何ですか。": [],
        "the final q1 café, คำถามคือเมืองหลวงของไทยอยู่ที่ไหน": [6, 7],
    }
    actual = collect_matches(spark, list(cases), items)
    assert actual == compute_reference_matches(list(cases), items)
    assert [[match["item_id"] for match in matches] for matches in actual] == list(
        cases.values()
    )


def test_large_benchmark_uses_single_pass_and_shared_instruction_adds_no_candidates(
    spark, monkeypatch
):
    rng = Random(2)
    num_sketched = spark.sparkContext.accumulator(0)
    candidate_counts = []
    instruction = " ".join(generate_words(rng, 30))
    items = [f"{instruction} {' '.join(generate_words(rng, 30))}" for _ in range(3000)]
    texts = [
        f"{instruction} {' '.join(generate_words(rng, 40))}" for _ in range(200)
    ] + [items[7]]
    original_describe = decontamination._Sketcher.describe
    original_candidates = decontamination._candidates

    def spy_describe(sketcher, batch):
        num_sketched.add(len(batch))
        return original_describe(sketcher, batch)

    def spy_candidates(*args):
        candidate_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(decontamination._Sketcher, "describe", spy_describe)
    monkeypatch.setattr(decontamination, "_candidates", spy_candidates)
    assert collect_matches(spark, texts, items) == [[]] * 200 + [
        [{"item_id": 7, "containment": 1.0}]
    ]
    assert (num_sketched.value, candidate_counts) == (len(texts), [1])


def test_signature_length_is_bounded_and_constant_within_size_partition(spark):
    lengths_df = spark.range(1, 200).select("id", signature_length(F.col("id"), 80))
    length_by_size = dict(map(tuple, lengths_df.collect()))
    assert all(
        size // 5 < length <= max(1, 0.45 * size)
        for size, length in length_by_size.items()
    )
    assert {length_by_size[size] for size in range(65, 129)} == {26}


def test_handles_edge_case_documents_and_items(spark):
    edge_case_df = make_edge_case_documents(
        spark, "matches", "item_id", "digest", "sketch"
    )
    phrase = "long text long text long"
    items_df = table(
        spark,
        ITEMS_SCHEMA,
        [(1, None), (2, ""), (3, "X"), (3, "X"), (None, phrase), (5, "id"), (6, "?!")],
    )
    matched_ids = [
        [match["item_id"] for match in row["matches"]]
        for row in records(find_benchmark_items(edge_case_df, items_df))
    ]
    assert matched_ids == [[], [], [], [3], [3], [3], [], [None], [], [5]]
    assert records(drop_contaminated(edge_case_df, items_df)) == [
        row for row, ids in zip(records(edge_case_df), matched_ids) if not ids
    ]


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, ["a b c d e"]), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert find_benchmark_items(
        documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a b c d e")])
    ).isEmpty()
