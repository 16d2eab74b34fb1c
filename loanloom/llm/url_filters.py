"""Filter URLs by rules, falling back to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. Each predicts a character from
the longest sufficiently frequent context, interpolated with all shorter contexts (Witten and Bell, 1991). A URL's log
ratio is the difference between its two per-character log-likelihoods. Platt scaling, fitted on held-out URLs, converts
that into a rejection probability.

An interpolated probability is a product with one factor per context and one per character n-gram. Both models therefore
reduce to a single table of n-gram weights, and scoring is a join and a sum, implemented entirely in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.batches import text_digest, private_name, text_or_empty
from loanloom.llm.fitting import minimize, sigmoid
from loanloom.llm.lookups import MOST_BROADCAST, split_hot_keys
from loanloom.operators.joins import salted_join
from loanloom.storage.workspace import Workspace

ALLOW, BLOCK = "allow", "block"

# The alphabet is the printable ASCII characters, one symbol for all other characters, and an end-of-URL marker.
ALPHABET_SIZE = 97
START, END, OTHER = "\x02", "\x03", "\x7f"

# One in this many example URLs is held out of training for calibration.
HOLDOUT_MODULUS = 5

# Weights are summed as fixed-point integers in this unit, so that verdicts do not depend on row order.
_WEIGHT_UNIT = 2.0**-32

# Log ratios are rounded to this many decimals for calibration, which bounds the histogram size.
_RATIO_DECIMALS = 3

_CLASS_SIGNS = {"rejected": 1, "accepted": -1}


@dataclass(frozen=True)
class UrlRule:
    """Assigns `verdict` to URLs on a lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")


@dataclass(frozen=True)
class UrlModel:
    """The materialized `gram` and `weight` table for both models, and the calibration `slope` and `intercept`.

    The `common` n-grams are small enough to broadcast; the `rare` ones, if any, use a shuffle join.
    """

    common: DataFrame
    rare: DataFrame | None
    order: int
    slope: float | None = None
    intercept: float | None = None


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def apply_rules(
    df: DataFrame, rules: Sequence[UrlRule], *, url: str = "url"
) -> DataFrame:
    """Add the URL's `host` and `path`, and the longest matching `rule` and its `verdict` (both null if none matches).

    The host runs from the first `://` to the next `/`, `?` or `#`, and the path from there to `?` or `#`. Both are
    empty for a null URL or one without `://`. Among rules of equal length, block rules take precedence.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        return F.when(
            host_matches & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )

    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.path,
        ),
    )
    best_match = F.coalesce(
        *map(match_rule, ranked_rules), F.lit(None).cast("array<string>")
    )
    parsed_df = df.withColumns({"host": _ascii_lower(host), "path": path})
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _explode_positions(urls_df: DataFrame) -> DataFrame:
    """Return one row per `position` in each URL's `symbols`, cast to binary so Spark can slice in constant time."""
    printable = F.lower(F.regexp_replace("url", "[^ -~]", OTHER))
    symbols_df = urls_df.withColumn(
        "symbols", F.concat(F.lit(START), printable, F.lit(END)).cast("binary")
    ).drop("url")
    return symbols_df.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.length("symbols")))
    )


def _ngram_ending_at_position(length: Column) -> Column:
    return F.substring("symbols", F.col("position") - length + 1, length)


def _suffixes(gram_col: str) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.length(gram_col)),
        lambda length: F.substring(gram_col, -length, length),
    )


def _count_ngrams(examples_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams per class. Only the longest are counted on the URLs; the rest are rolled up from their suffixes."""
    longest_ngram = _ngram_ending_at_position(
        F.least(F.col("position"), F.lit(order + 1))
    ).alias("longest")
    return (
        _explode_positions(examples_df)
        .filter(F.col("position") > 1)
        .groupBy(longest_ngram)
        .agg(
            F.count_if("is_rejected").alias("rejected"),
            F.count_if(~F.col("is_rejected")).alias("accepted"),
        )
        .select(F.explode(_suffixes("longest")).alias("gram"), *_CLASS_SIGNS)
        .groupBy("gram")
        .agg(*(F.sum(label).alias(label) for label in _CLASS_SIGNS))
    )


def _smooth_counts(counts_df: DataFrame, least_count: int) -> DataFrame:
    """Compute each n-gram's Witten-Bell discounted probability (`own`) and backoff weight (`escape`) per class."""
    # Each window partition has at most one row per alphabet symbol.
    context_window = Window.partitionBy("context")

    def smooth_class(label: str) -> Column:
        total = F.sum(label).over(context_window)
        n_distinct = F.count_if(F.col(label) > 0).over(context_window)
        discounted, escape = (
            F.when(total >= least_count, count / (total + n_distinct))
            for count in (F.col(label), n_distinct)
        )
        return F.struct(
            discounted.otherwise(0.0).alias("own"),
            escape.otherwise(1.0).alias("escape"),
        ).alias(label)

    frequency = (F.col("accepted") + F.col("rejected")).alias("uses")
    with_context_df = counts_df.withColumn(
        "context", F.substring("gram", 1, F.length("gram") - 1)
    )
    return with_context_df.select(
        "gram", "context", frequency, *map(smooth_class, _CLASS_SIGNS)
    )


def _compute_ngram_weights(smoothed_df: DataFrame) -> DataFrame:
    """Compute each n-gram's per-occurrence contribution to the log-likelihood ratio, as an outcome and as a context."""
    gram = F.col("gram")

    def interpolate(backoff_prob: Column, level: Column) -> Column:
        return level["own"] + level["escape"] * backoff_prob

    def compute_log_gain(label: str) -> Column:
        levels = F.col("levels")[label]
        backoff_prob = F.aggregate(
            F.slice(levels, 1, F.length(gram) - 1),
            F.lit(1 / ALPHABET_SIZE),
            interpolate,
        )
        top_level = F.element_at(levels, -1)
        return F.log1p(top_level["own"] / (top_level["escape"] * backoff_prob))

    suffixes_df = smoothed_df.select(
        gram, "uses", F.explode(_suffixes("gram")).alias("suffix")
    )
    outcomes_df = (
        salted_join(
            suffixes_df,
            smoothed_df.select(gram.alias("suffix"), *_CLASS_SIGNS),
            ["suffix"],
            "inner",
        )
        .groupBy("gram", "uses")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.length("suffix"), *_CLASS_SIGNS))
            ).alias("levels")
        )
        .select(
            "gram",
            "uses",
            sum(
                sign * compute_log_gain(label) for label, sign in _CLASS_SIGNS.items()
            ).alias("weight"),
        )
    )
    escape_log_ratio = sum(
        sign * F.log(F.col(label)["escape"]) for label, sign in _CLASS_SIGNS.items()
    )
    contexts_df = smoothed_df.groupBy("context").agg(
        F.sum("uses"), F.max(escape_log_ratio)
    )
    weight = F.sum(F.round(F.col("weight") / _WEIGHT_UNIT).cast("long")).alias("weight")
    return (
        outcomes_df.union(contexts_df)
        .groupBy("gram")
        .agg(weight, F.max("uses").alias("uses"))
        .filter("weight != 0")
    )


def _compute_log_ratios(urls_df: DataFrame, model: UrlModel) -> DataFrame:
    """Add the per-character log `ratio` and replace `url` with its `digest`. Input rows must be distinct."""
    keyed_df = urls_df.withColumns(
        {"digest": text_digest("url"), "predicted": F.length("url") + 1}
    )
    keys = keyed_df.drop("url").columns
    position = F.col("position")
    # Each URL explodes into hundreds of n-grams. Spark cannot anticipate that and would use too few partitions.
    keyed_df = keyed_df.repartition(
        int(urls_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    # The empty context applies to every symbol except the start marker.
    lengths = F.sequence(
        (position == 1).cast("int"), F.least(position, F.lit(model.order + 1))
    )
    ngrams_df = (
        _explode_positions(keyed_df)
        .withColumn("length", F.explode(lengths))
        .withColumn("gram", _ngram_ending_at_position(F.col("length")))
    )
    weighted_df = ngrams_df.join(F.broadcast(model.common), "gram", "left").select(
        *keys, "gram", "weight"
    )
    if model.rare is not None:
        unmatched_df = weighted_df.filter(F.isnull("weight")).drop("weight")
        weighted_df = weighted_df.unionByName(
            salted_join(unmatched_df, model.rare.drop("uses"), ["gram"], "inner")
        )
    log_ratio = (
        F.coalesce(F.sum("weight"), F.lit(0)) * _WEIGHT_UNIT / F.col("predicted")
    )
    return weighted_df.groupBy(*keys).agg(log_ratio.alias("ratio")).drop("predicted")


def _fit_platt_scaling(histogram: Sequence[tuple[float, bool, int]]) -> list[float]:
    """Fit the Platt scaling slope and intercept to URL counts by log ratio and class."""
    # One pseudo-observation per class, plus label smoothing, keeps the fit finite when the classes are separable.
    log_ratios, is_rejected, counts = map(
        np.array, zip((1.0, True, 1), (-1.0, False, 1), *histogram)
    )
    smoothing = 1 / (
        np.where(is_rejected, counts[is_rejected].sum(), counts[~is_rejected].sum()) + 2
    )
    targets = np.where(is_rejected, 1 - smoothing, smoothing)
    weights = counts / counts.sum()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] * log_ratios + params[1]
        errors = weights * (sigmoid(logits) - targets)
        return weights @ (np.logaddexp(0, logits) - targets * logits), np.array(
            [errors @ log_ratios, errors.sum()]
        )

    return minimize(objective, np.array([1.0, 0.0]), steps=200).tolist()


def is_held_out(url: str | Column) -> Column:
    """Return whether an example URL is held out of training for calibration."""
    return F.crc32(url) % HOLDOUT_MODULUS == 0


def fit_url_model(
    examples_df: DataFrame,
    *,
    url: str = "url",
    order: int = 5,
    least_count: int = 3,
    most_broadcast: int = MOST_BROADCAST,
    work_dir: str | None = None,
) -> UrlModel:
    """Fit the model on all URLs in `examples_df` whose `verdict` is allow or block, ignoring other rows and null URLs.

    Examples are deduplicated by URL and verdict. A context has at most `order` characters, and a model uses it only if
    it occurs at least `least_count` times. Unless both verdicts are present, the classes cannot be distinguished and
    the model is left uncalibrated. `most_broadcast` controls task memory and never changes the result.
    """
    if order < 0 or least_count < 1:
        raise ValueError("order must not be negative, and least_count must be positive")
    workspace = Workspace(examples_df.sparkSession, work_dir)
    verdict = F.col("verdict")
    labeled_df = (
        examples_df.filter(verdict.isin(ALLOW, BLOCK))
        .select(url, verdict == BLOCK)
        .toDF("url", "is_rejected")
    )
    with workspace.scratch() as materialize:
        distinct_df = materialize(labeled_df.dropna().distinct())
        smoothed_df = materialize(
            _smooth_counts(
                _count_ngrams(distinct_df.filter(~is_held_out("url")), order),
                least_count,
            )
        )
        model = UrlModel(
            *split_hot_keys(
                workspace.materialize(_compute_ngram_weights(smoothed_df)),
                "uses",
                most_broadcast,
            ),
            order,
        )
        if distinct_df.agg(F.min("is_rejected") < F.max("is_rejected")).first()[0]:
            holdout_df = _compute_log_ratios(
                distinct_df.filter(is_held_out("url")), model
            )
            histogram = (
                holdout_df.groupBy(F.round("ratio", _RATIO_DECIMALS), "is_rejected")
                .count()
                .collect()
            )
            slope, intercept = _fit_platt_scaling(sorted(histogram))
            model = replace(model, slope=slope, intercept=intercept)
    return model


def score_urls(df: DataFrame, model: UrlModel, *, url: str = "url") -> DataFrame:
    """Add `log_ratio`, the per-character log-likelihood ratio of rejected to accepted, and the rejection `probability`.

    Null URLs are scored as empty strings, and an uncalibrated model gives null probabilities. Each distinct URL is
    scored once and joined back to the input with a shuffle, so drop any large unneeded columns first.
    """
    digest_col = private_name("digest")
    ratio_col = private_name("ratio")
    ratios_df = _compute_log_ratios(
        df.select(text_or_empty(url).alias("url")).distinct(), model
    ).toDF(digest_col, ratio_col)
    probability = 0.5 + 0.5 * F.tanh(
        0.5 * (F.lit(model.slope) * F.col(ratio_col) + F.lit(model.intercept))
    )
    scored_df = df.join(ratios_df, text_digest(url) == F.col(digest_col))
    return scored_df.withColumns(
        {"log_ratio": F.col(ratio_col), "probability": probability}
    ).drop(digest_col, ratio_col)


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    *,
    url: str = "url",
    least_probability: float = 0.5,
) -> DataFrame:
    """Add the columns from `apply_rules` and `score_urls`, with a `verdict` for every row.

    A URL that matches no rule is blocked if its rejection probability is at least `least_probability`, else allowed.
    """
    predicted_verdict = F.when(
        F.col("probability") >= least_probability, BLOCK
    ).otherwise(ALLOW)
    with_rules_df = apply_rules(score_urls(df, model, url=url), rules, url=url)
    return with_rules_df.withColumn("verdict", F.coalesce("verdict", predicted_verdict))
