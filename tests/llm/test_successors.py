"""Tests that with_successor matches the next-element order of a sorted list."""

from random import Random

import pytest

from loanloom.llm.successors import with_successor
from tests.llm.support import EDGE_CASE_TEXTS, make_edge_case_documents, records, table
from tests.support.results import rows


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("count", [0, 1, 400])
def test_each_row_gets_next_value_with_wraparound(spark, count, descending):
    rng = Random(1)
    keys = sorted(
        [2**63 - 1, -(2**63), *rng.sample(range(-999, 999), count)][:count],
        reverse=descending,
    )
    input_df = table(spark, "key long, value long", zip(keys, keys))
    result_df = with_successor(input_df, "key", "value", "next", descending=descending)
    assert rows(result_df, "key", "next") == sorted(zip(keys, keys[1:] + keys[:1]))
    assert (
        "SinglePartition"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_preserves_rows_with_duplicate_and_null_keys(spark):
    documents_df = table(
        spark, "doc_id int, text string", [(1, "a"), (2, "b"), (2, "c"), (None, "d")]
    )
    result_df = with_successor(documents_df, "doc_id", "text", "next", descending=True)
    assert rows(result_df, "text", "next") == [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("d", None),
    ]


def test_edge_case_values_and_extra_columns_pass_through(spark):
    results = records(
        with_successor(
            make_edge_case_documents(spark, "key", "next"), "doc_id", "text", "next"
        )
    )
    assert [row["next"] for row in results] == [
        *EDGE_CASE_TEXTS[1:4],
        "x",
        *EDGE_CASE_TEXTS[4:],
        None,
        None,
    ]
    assert {row["key"] for row in results} == {"extra"}
