"""Count aligned token id pairs between two tokenizers across a corpus, and score each document by those counts.

Every token of A is linked to every token of B in its alignment group; see `alignment`. By far the most common group has
one token on each side with identical bytes. A precomputed identity map gives that B id for each A id, so these links
are counted and looked up in vocabulary-sized vectors. Only non-identity links are shuffled as pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.alignment import ALIGNMENT_COLUMNS, unpack
from loanloom.llm.batches import annotate_batches, private_name, iter_slices
from loanloom.llm.lookups import MOST_BROADCAST, split_hot_keys
from loanloom.llm.token_bytes import ByteMappedTokenizer
from loanloom.operators.joins import salted_join
from loanloom.storage.workspace import Workspace, configured

# A row index within a slice and two token ids are packed into one int64.
ID_BITS = 21
_ID_MASK = 2**ID_BITS - 1
_PAIR_MASK = 2 ** (2 * ID_BITS) - 1

# Groups with more links than this have their ids deduplicated before the cross product.
_LARGE_GROUP_THRESHOLD = 1024

# A task aggregates and flushes its non-identity pairs once it has buffered this many.
_MAX_BUFFERED_PAIRS = 2_000_000

# An alignment is several times the size of its text, so Spark's default batch sizes would use too much memory.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


def build_identity_map(
    tokenizer_a: ByteMappedTokenizer, tokenizer_b: ByteMappedTokenizer
) -> np.ndarray:
    """Map each A id to the B id with the same bytes, or -1. Ties go to the last id, favoring pieces over raw bytes."""
    if max(len(tokenizer_a.spellings), len(tokenizer_b.spellings)) > _ID_MASK:
        raise ValueError(f"a vocabulary may have at most {_ID_MASK} ids")
    b_id_by_token = {
        token: token_id
        for token_id, token in enumerate(tokenizer_b.spellings.to_pylist())
    }
    return np.array(
        [b_id_by_token.get(token, -1) for token in tokenizer_a.spellings.to_pylist()],
        np.int32,
    )


def _count_links_per_row(
    a_ids: pa.Array, a_ends: pa.Array, b_ids: pa.Array, b_ends: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the row index, packed id pair and link count for each distinct pair in each row."""
    (a, offsets), (b, _) = unpack(a_ids, "<u4"), unpack(b_ids, "<u4")
    a = (np.repeat(np.arange(len(a_ids)), np.diff(offsets)) << ID_BITS | a) << ID_BITS
    a_stops, b_stops = (
        np.flatnonzero(unpack(ends, "?")[0]) + 1 for ends in (a_ends, b_ends)
    )
    a_sizes = np.diff(a_stops, prepend=0)
    b_sizes = np.diff(b_stops, prepend=0)
    is_large = a_sizes * b_sizes > _LARGE_GROUP_THRESHOLD
    fanout = np.repeat(b_sizes * ~is_large, a_sizes)
    b_shifts = np.repeat(np.cumsum(fanout) - np.repeat(b_stops, a_sizes), fanout)
    partials = [
        np.unique(
            np.repeat(a, fanout) | b[np.arange(len(b_shifts)) - b_shifts],
            return_counts=True,
        )
    ]
    for group in np.flatnonzero(is_large):
        left, left_counts = np.unique(
            a[a_stops[group] - a_sizes[group] : a_stops[group]], return_counts=True
        )
        right, right_counts = np.unique(
            b[b_stops[group] - b_sizes[group] : b_stops[group]], return_counts=True
        )
        partials.append(
            (
                (left[:, None] | right).ravel(),
                np.outer(left_counts, right_counts).ravel(),
            )
        )
    keys, n_links = map(np.concatenate, zip(*partials))
    if len(partials) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        n_links = _sum_by_index(inverse, n_links, len(keys))
    return keys >> 2 * ID_BITS, keys & _PAIR_MASK, n_links


def _sum_by_index(indices: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    totals = np.zeros(length, np.int64)
    np.add.at(totals, indices, values)
    return totals


def _is_identity(pairs: np.ndarray, identity_map: np.ndarray) -> np.ndarray:
    return identity_map[pairs >> ID_BITS] == pairs & _ID_MASK


def count_links(
    aligned_df: DataFrame, identity_map: np.ndarray, *, work_dir: str | None = None
) -> DataFrame:
    """Materialize one row per linked pair: `a_id`, `b_id`, `is_identity` and `n_documents`, its document frequency.

    Duplicate rows are counted separately, and rows without tokens are ignored.
    """

    def build_partial_counts(
        pairs: list[np.ndarray], identity_counts: np.ndarray
    ) -> pa.RecordBatch:
        unique_pairs, counts = np.unique(
            np.concatenate([identity_counts[:0], *pairs]), return_counts=True
        )
        return pa.record_batch(
            {"pair": [unique_pairs], "count": [counts], "vector": [identity_counts]}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identity_counts = np.zeros(len(identity_map), np.int64)
        buffered_pairs = []
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in iter_slices(batch[0])
        ):
            _, pairs, _ = _count_links_per_row(*chunk.columns)
            is_identity = _is_identity(pairs, identity_map)
            np.add.at(identity_counts, pairs[is_identity] >> ID_BITS, 1)
            buffered_pairs.append(pairs[~is_identity])
            if sum(map(len, buffered_pairs)) >= _MAX_BUFFERED_PAIRS:
                yield build_partial_counts(buffered_pairs, identity_counts[:0])
                buffered_pairs = []
        yield build_partial_counts(buffered_pairs, identity_counts)

    workspace = Workspace(aligned_df.sparkSession, work_dir)
    total = F.sum("count").alias("n_documents")
    schema = "pair array<long>, count array<long>, vector array<long>"
    b_id = F.from_json(F.lit(str(identity_map.tolist())), "array<int>")[F.col("a_id")]
    with configured(
        workspace.spark, _SMALL_BATCH_CONF
    ), workspace.scratch() as materialize:
        partials_df = materialize(
            aligned_df.select(*ALIGNMENT_COLUMNS).mapInArrow(count_partition, schema)
        )
        nonzero_df = partials_df.select(
            F.posexplode("vector").alias("a_id", "count")
        ).filter(F.col("count") > 0)
        identity_df = (
            nonzero_df.groupBy("a_id")
            .agg(total)
            .select("a_id", b_id.alias("b_id"), F.lit(True), "n_documents")
        )
        pairs_df = (
            partials_df.select(F.inline(F.arrays_zip("pair", "count")))
            .groupBy("pair")
            .agg(total)
        )
        id_cols = (
            col.cast("int")
            for col in (
                F.shiftright("pair", ID_BITS),
                F.col("pair").bitwiseAND(_ID_MASK),
            )
        )
        counts_df = identity_df.union(
            pairs_df.select(*id_cols, F.lit(False), "n_documents")
        )
        return workspace.materialize(
            counts_df.toDF("a_id", "b_id", "is_identity", "n_documents")
        )


@dataclass(frozen=True)
class _KnownCounts:
    """Lookups sent to every task: three vectors indexed by A id, and sorted hot non-identity `pairs` with `counts`."""

    identity: np.ndarray
    identity_counts: np.ndarray
    best_counts: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    @classmethod
    def collect(
        cls, link_counts_df: DataFrame, hot_df: DataFrame, identity_map: np.ndarray
    ) -> "_KnownCounts":
        count = F.col("n_documents")
        by_id_df = link_counts_df.groupBy("a_id").agg(
            F.max(count * F.col("is_identity").cast("int")), F.max(count)
        )
        a_ids, *aggregates = (
            column.to_numpy() for column in by_id_df.toArrow().columns
        )
        pairs, counts = hot_df.select("pair", count).toArrow().sort_by("pair").columns
        vectors = (
            _sum_by_index(a_ids, values, len(identity_map)) for values in aggregates
        )
        # Append a sentinel larger than any real pair so that searchsorted always returns a valid index.
        return cls(
            identity_map,
            *vectors,
            np.append(pairs.to_numpy(), _PAIR_MASK),
            np.append(counts.to_numpy(), 0),
        )

    def describe(self, *alignment: pa.Array) -> Iterator[list]:
        """Yield each row's partial scores from these lookups, along with its unmatched pairs."""
        for chunk in iter_slices(alignment[0]):
            rows, pairs, n_links = _count_links_per_row(
                *(column[chunk] for column in alignment)
            )
            a_ids, indices, n_rows = (
                pairs >> ID_BITS,
                self.pairs.searchsorted(pairs),
                chunk.stop - chunk.start,
            )
            non_identity_counts = self.counts[indices] * (self.pairs[indices] == pairs)
            counts = np.where(
                _is_identity(pairs, self.identity),
                self.identity_counts[a_ids],
                non_identity_counts,
            )
            max_counts, is_unmatched = self.best_counts[a_ids], counts == 0
            unmatched = pa.StructArray.from_arrays(
                [pairs, n_links, max_counts], ["pair", "links", "best"]
            ).filter(is_unmatched)
            scores = (
                _sum_by_index(rows, n_links * factor, n_rows)
                for factor in (1, (counts == max_counts) & ~is_unmatched, counts)
            )
            yield [
                *scores,
                pa.ListArray.from_arrays(
                    rows[is_unmatched].searchsorted(np.arange(n_rows + 1)), unmatched
                ),
            ]


def _add_rare_pair_scores(
    scored_df: DataFrame, row_id_col: str, unmatched_col: str, rare_df: DataFrame
) -> DataFrame:
    """Join the pairs in `unmatched_col` to `rare_df` and add their contribution to the scores."""
    n_links = F.col("links")
    count = F.col("n_documents")
    delta_col = private_name("added")
    aggs = {
        "n_best": F.sum(F.when(count == F.col("best"), n_links)),
        "count_sum": F.sum(n_links * count),
    }
    matched_df = salted_join(
        scored_df.select(row_id_col, F.inline(unmatched_col)),
        rare_df,
        ["pair"],
        "inner",
    )
    deltas_df = matched_df.groupBy(row_id_col).agg(
        F.struct(*(agg.alias(name) for name, agg in aggs.items())).alias(delta_col)
    )
    updated_scores = {
        name: F.col(name) + F.coalesce(F.col(delta_col)[name], F.lit(0))
        for name in aggs
    }
    return scored_df.join(deltas_df, row_id_col, "left").withColumns(updated_scores)


def score_links(
    aligned_df: DataFrame,
    link_counts_df: DataFrame,
    identity_map: np.ndarray,
    *,
    most_broadcast: int = MOST_BROADCAST,
    work_dir: str | None = None,
) -> DataFrame:
    """Replace each row's alignment with three scores measuring how typical it is, all 0 for a row without tokens:

    - `n_links`: the number of links.
    - `n_best`: the number of links whose pair has the highest count for its A id, including ties.
    - `count_sum`: the sum of the pair counts over all links. Pairs missing from `link_counts_df` contribute 0.

    The result is materialized. Up to `most_broadcast` of the most frequent non-identity pairs are sent to the tasks and
    the rest are joined, so this limit controls task memory and never changes the result.
    """
    spark = aligned_df.sparkSession
    row_id_col = private_name("row")
    unmatched_col = private_name("rest")
    pair_key = F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")
    non_identity_df = link_counts_df.filter(~F.col("is_identity")).select(
        pair_key.alias("pair"), "n_documents"
    )
    hot_df, rare_df = split_hot_keys(non_identity_df, "n_documents", most_broadcast)
    lookup = _KnownCounts.collect(link_counts_df, hot_df, identity_map)
    schema = f"{' long, '.join(_SCORE_COLUMNS)} long, {unmatched_col} array<struct<pair: long, links: long, best: long>>"
    scored_df = annotate_batches(
        aligned_df, schema, lambda: lookup.describe, *map(F.col, ALIGNMENT_COLUMNS)
    ).drop(*ALIGNMENT_COLUMNS)
    with configured(spark, _SMALL_BATCH_CONF):
        # Materialize so that the generated row ids stay stable across retries.
        scored_df = Workspace(spark, work_dir).materialize(
            scored_df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
    return (
        scored_df
        if rare_df is None
        else _add_rare_pair_scores(scored_df, row_id_col, unmatched_col, rare_df)
    ).drop(row_id_col, unmatched_col)
