"""Tests for URL rules and language-model log ratios, checked against a pure-Python reference. URLs are synthetic."""

import re
from collections import Counter, defaultdict
from math import log
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanloom.llm import jobs
from loanloom.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
    score_urls,
)
from tests.llm.support import records, table, generate_words

EXAMPLES_SCHEMA = "url string, verdict string"


def pages(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls))


def generate_url(rng: Random, is_spam: bool) -> str:
    topic = rng.choice(
        ["casino", "pills", "free-cash"] if is_spam else ["news", "library", "garden"]
    )
    name, page = generate_words(rng, 2)
    return f"https://{name}{topic}.example/{page}/{rng.randrange(100)}"


def fit_reference_log_likelihood(training_urls: set[str], order: int, min_count: int):
    def iter_ngrams(url: str):
        symbols = [
            "start",
            *(symbol.lower() if " " <= symbol <= "~" else "other" for symbol in url),
            "end",
        ]
        for i in range(1, len(symbols)):
            yield [
                tuple(symbols[i - length : i]) for length in range(min(order, i) + 1)
            ], symbols[i]

    counts_by_context = defaultdict(Counter)
    for contexts, symbol in (
        ngram for url in training_urls for ngram in iter_ngrams(url)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1

    def compute_probability(contexts: list, symbol: str) -> float:
        probability = 1 / 97
        for counts in (
            counts_by_context[context]
            for context in contexts
            if counts_by_context[context].total() >= min_count
        ):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return probability

    return lambda url: sum(
        log(compute_probability(*ngram)) for ngram in iter_ngrams(url)
    )


@pytest.mark.parametrize(
    ("order", "least_count", "most_broadcast"), [(5, 3, 10**6), (2, 1, 50)]
)
def test_log_ratios_match_reference_models(spark, order, least_count, most_broadcast):
    rng = Random(1)
    examples = [
        (generate_url(rng, n % 3 == 0), BLOCK if n % 3 == 0 else ALLOW)
        for n in range(150)
    ]
    examples += [examples[1]] * 40 + [
        (examples[2][0], BLOCK),
        ("", BLOCK),
        ("x", ALLOW),
        ("http://Ü📱.example", BLOCK),
    ]
    invalid_examples = [
        (None, BLOCK),
        ("https://a.example/", None),
        ("https://b.example/", "maybe"),
    ]
    settings = {
        "order": order,
        "least_count": least_count,
        "most_broadcast": most_broadcast,
    }
    model = fit_url_model(
        table(spark, EXAMPLES_SCHEMA, examples + invalid_examples), **settings
    )
    assert model.common.count() <= most_broadcast and (model.rare is None) == (
        most_broadcast > 50
    )

    def fit_reference(label: str):
        training_urls = {
            url
            for url, verdict in examples
            if verdict == label and crc32(url.encode()) % 5
        }
        return fit_reference_log_likelihood(training_urls, order, least_count)

    block_log_likelihood = fit_reference(BLOCK)
    allow_log_likelihood = fit_reference(ALLOW)
    urls = [generate_url(rng, n % 2 == 0) for n in range(20)] + [
        "",
        "x",
        "HTTPS://CASINO",
        "東京\x02\x03📱\n",
        "~" * 300,
    ]
    expected = [
        (block_log_likelihood(url) - allow_log_likelihood(url)) / (len(url) + 1)
        for url in urls
    ]
    results = records(score_urls(pages(spark, urls), model), "page_id")
    assert [row["log_ratio"] for row in results] == pytest.approx(expected, abs=1e-8)


def test_unseen_urls_get_calibrated_probabilities_and_rules_take_precedence(spark):
    rng = Random(2)
    # With 10% label noise, calibrated probabilities should stay away from 0 and 1.
    examples = [
        (generate_url(rng, n % 2), BLOCK if n % 2 ^ (rng.random() < 0.1) else ALLOW)
        for n in range(4000)
    ]
    model = fit_url_model(table(spark, EXAMPLES_SCHEMA, examples))
    unseen_df = pages(
        spark,
        [*(generate_url(rng, n % 2) for n in range(400)), "https://casino.example/a/1"],
    )
    classified_df = classify_urls(unseen_df, [UrlRule(ALLOW, "casino.example")], model)
    *unmatched_rows, allowlisted_row = records(classified_df, "page_id")
    assert (
        np.mean(
            [(row["verdict"] == BLOCK) == row["page_id"] % 2 for row in unmatched_rows]
        )
        > 0.7
    )
    for label in (ALLOW, BLOCK):
        label_rows = [row for row in unmatched_rows if row["verdict"] == label]
        expected_probability = np.mean(
            [0.9 if row["page_id"] % 2 else 0.1 for row in label_rows]
        )
        assert np.mean([row["probability"] for row in label_rows]) == pytest.approx(
            expected_probability, abs=0.07
        )
    assert (allowlisted_row["rule"], allowlisted_row["verdict"]) == (
        "casino.example",
        ALLOW,
    )
    at_threshold_df = classify_urls(
        unseen_df, [], model, least_probability=unmatched_rows[0]["probability"]
    )
    assert records(at_threshold_df, "page_id")[0]["verdict"] == BLOCK


def test_applies_longest_matching_rule(spark):
    rules = [
        *jobs.URL_RULES,
        UrlRule(ALLOW, "a.net", "/"),
        UrlRule(BLOCK, "net", "/ab"),
    ]
    cases = {
        "https://WWW.Example.ORG/es/x?q=/en/1": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/10#top": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            BLOCK,
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://example.org:80/": ("example.org:80", "/", None, None),
        "a\n://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", BLOCK),
        "http://É.a.net/ab": ("É.a.net", "/ab", "net/ab", BLOCK),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    results = records(apply_rules(pages(spark, cases), rules), "page_id")
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in results
    ] == list(cases.values())
    with pytest.raises(ValueError):
        UrlRule("deny", "org")


def test_classifies_edge_case_rows_and_preserves_extra_columns(spark):
    urls = [
        None,
        "",
        "http://a.org/",
        "http://a.org/",
        "http://a.com/de/",
        "http://a.org/" + "é/x" * 100_000,
    ]
    conflicting_columns = (
        "host",
        "verdict",
        "gram",
        "digest",
        "ratio",
        "probability",
        "_salt",
        "dotted.name",
    )
    edge_case_df = pages(spark, urls).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("extra"))
    )
    results = records(
        classify_urls(
            edge_case_df,
            jobs.URL_RULES,
            fit_url_model(apply_rules(edge_case_df, jobs.URL_RULES)),
        ),
        "page_id",
    )
    assert [row["verdict"] for row in results[2:]] == [ALLOW, ALLOW, BLOCK, ALLOW]
    assert (
        results[0]["verdict"] == results[1]["verdict"]
        and results[0]["log_ratio"] == results[1]["log_ratio"]
    )
    assert all(
        row["gram"] == row["_salt"] == "extra" and 0 <= row["probability"] <= 1
        for row in results
    )


@pytest.mark.parametrize("examples", [[], [("http://a.example/", BLOCK)]])
def test_only_rules_block_when_training_data_lacks_a_class(spark, examples):
    model = fit_url_model(table(spark, EXAMPLES_SCHEMA, examples))
    results = records(
        classify_urls(
            pages(spark, ["http://a.example/", "x://com/de/"]), jobs.URL_RULES, model
        ),
        "page_id",
    )
    assert [(row["verdict"], row["probability"]) for row in results] == [
        (ALLOW, None),
        (BLOCK, None),
    ]
    assert classify_urls(pages(spark, []), [], model).isEmpty()


def test_job_classifies_every_page_without_python_udfs(spark, data_dir):
    result_df = jobs.url_filter(spark, str(data_dir / "sf0.01"))
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    results = records(result_df, "page_id")
    assert (
        len(results) == pq.read_metadata(data_dir / "sf0.01" / "pages.parquet").num_rows
    )
    assert all(
        (row["verdict"] == BLOCK) == (row["probability"] >= 0.5)
        for row in results
        if not row["rule"]
    )
    assert (
        np.mean(
            [
                (row["verdict"] == BLOCK) == (row["probability"] >= 0.5)
                for row in results
                if row["rule"]
            ]
        )
        > 0.9
    )
