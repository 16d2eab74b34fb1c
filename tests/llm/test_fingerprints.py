"""Test that the fingerprint peeling decoder recovers exactly the added and removed paragraphs."""

from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from loanloom.llm.fingerprints import (
    INITIAL_WIDTH,
    add_fingerprints,
    compare_fingerprints,
    compare_versions,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    records,
    table,
)

VERSIONS_SCHEMA = "doc_id long, old string, new string"


def hash_lines(text: str | None) -> set[int]:
    lines = {
        line.strip(" ") for line in (text or "").replace("\r", "\n").split("\n")
    } - {""}
    return {
        int.from_bytes(xxh64(line.encode(), seed=42).digest(), signed=True)
        for line in lines
    }


def make_paragraphs(start: int, stop: int) -> str:
    return "\n\n".join(f"Paragraph {index}." for index in range(start, stop))


def test_recovers_diffs_of_any_size(spark):
    rng = Random(1)
    pairs = [
        (make_paragraphs(0, rng.randrange(60)), make_paragraphs(rng.randrange(30), 45))
        for _ in range(150)
    ]
    pairs += [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]), ("a\nb\na", " b \r\n\r\na")]
    pairs += [
        (make_paragraphs(0, 1500), make_paragraphs(700, 2200)),
        (make_paragraphs(0, 5000), make_paragraphs(2, 5003)),
    ]
    diff_df = compare_versions(
        table(
            spark,
            VERSIONS_SCHEMA,
            [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        ),
        "old",
        "new",
    )
    assert "Python" not in diff_df._jdf.queryExecution().executedPlan().toString()
    results = records(diff_df)
    for row in results:
        old = hash_lines(row["old"])
        new = hash_lines(row["new"])
        assert (row["removed"], row["added"]) == (sorted(old - new), sorted(new - old))
        assert row["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (old == new)
    assert (
        results[-1]["width"] == INITIAL_WIDTH < results[-2]["width"]
        and len(results[-1]["old_fingerprint"]) < 2500
    )


def test_stored_fingerprints_recover_small_diff_and_flag_large_diff_as_incomplete(
    spark,
):
    texts = [
        make_paragraphs(0, 300),
        make_paragraphs(1, 300),
        make_paragraphs(150, 450),
    ]
    baseline, similar, dissimilar = (
        row["fingerprint"] for row in records(add_fingerprints(documents(spark, texts)))
    )
    pairs_df = table(
        spark,
        VERSIONS_SCHEMA,
        [(0, baseline, similar), (1, baseline, dissimilar), (2, None, None)],
    )
    small_diff, large_diff, null_diff = records(
        compare_fingerprints(pairs_df, "old", "new")
    )
    assert (small_diff["removed"], small_diff["added"], small_diff["likeness"]) == (
        [*hash_lines("Paragraph 0.")],
        [],
        299 / 300,
    )
    assert (
        large_diff["is_complete"],
        large_diff["likeness"],
        null_diff["likeness"],
    ) == (False, None, 1)


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(
        spark, "likeness", "state", "sorted", "c", "i", "d"
    ).withColumn("new", F.lit("x"))
    results = records(compare_versions(edge_case_df, "text", "new"))
    assert [row["likeness"] for row in results] == [0, 0, 0, 1, 1, 1, 0, 0, 0, 0]
    assert [row["old_fingerprint"] for row in results[:2]] == ["0", "0"] and results[0][
        "state"
    ] == "extra"
    assert add_fingerprints(documents(spark, [])).isEmpty()
