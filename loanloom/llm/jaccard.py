"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Sketch blocks are counted across the corpus. A set with more unique blocks than the mismatch tolerance cannot have
   a match, which prunes most of a corpus in one pre-aggregated shuffle of keys.
3. The remaining candidates are joined on block key within each band, each skipping its most frequent spare blocks
   (prefix filtering). Buckets with the same minimum document id are merged, so that a cluster of near-duplicates
   forms a few groups instead of one per block.
4. Groups are compared in tiles: pairs are filtered by sketch Hamming distance, then verified exactly on their texts.
5. Oversized groups, which exceed a tile, are stripped of their common shingles and split if they are not yet
   connected; see `crowds`.

No step is probabilistic or caps the bucket size. Every step is materialized in the shared work directory.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loanloom.llm.batches import annotate, private_name, iter_slices, utf8_bytes
from loanloom.llm.crowds import find_component_merges
from loanloom.llm.parity import BAND_MASK, Similarity
from loanloom.llm.tiles import (
    plan_across_chunks,
    surviving,
    tile_sketch,
    find_similar_pairs,
    verified_merges,
    plan_within_chunks,
)
from loanloom.operators.graph import connected_components
from loanloom.operators.joins import salted_join
from loanloom.storage.workspace import Materialize, Workspace, eager_shuffle_cleanup

CHUNK_SHINGLES = 500_000

# Broadcast up to this many ids (about 64 MB as a hash table). Larger id lists require shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000

# Maps a text to arrays of 64-bit keys, each paired with its number of spare keys (those the join may skip).
_KeyExtractor = Callable[[bytes], Iterable[tuple[np.ndarray, int]]]


def _explode_keys(texts: DataFrame, extract_keys: _KeyExtractor) -> DataFrame:
    """Explode each text into one row per `key`, adding `spare` and keeping every column except `text`."""
    passthrough_schema = texts.drop("text").schema
    column_names = list(passthrough_schema.names)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            extracted = [
                (row, *keys)
                for row, text in enumerate(chunk["text"].to_pylist())
                for keys in extract_keys(text)
            ]
            if extracted:
                rows, keys, spare_counts = zip(*extracted)
                key_counts = list(map(len, keys))
                repeated = chunk.select(column_names).take(np.repeat(rows, key_counts))
                new_columns = [
                    np.concatenate(keys),
                    np.repeat(spare_counts, key_counts),
                ]
                yield pa.record_batch(
                    [*repeated.columns, *new_columns], [*column_names, "key", "spare"]
                )

    return texts.mapInArrow(
        explode_batches,
        f"{passthrough_schema.toNullable().toDDL()}, key long, spare long",
    )


def _select_ids(materialized_df: DataFrame, name: str) -> DataFrame:
    """Select the first column as join key `name`, with a broadcast hint if the table is small enough."""
    ids = materialized_df.select(materialized_df[0].alias(name))
    return F.broadcast(ids) if materialized_df.count() <= MAX_BROADCAST_IDS else ids


def _count_docs_per_key(keys: DataFrame, *group_columns: str) -> DataFrame:
    return keys.groupBy(*group_columns, "key").agg(
        F.count("*").alias("holders"), F.min("id").alias("first_holder")
    )


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Relabel each group with the smallest group id it shares a member with, so a cluster forms one group, not many."""
    min_group = F.min("group").over(Window.partitionBy("id"))
    group_mapping = (
        members.withColumn("first", min_group)
        .groupBy("group")
        .agg(F.min("first").alias("crowd"))
    )
    relabelled = salted_join(members, group_mapping, ["group"], "inner")
    return relabelled.select(
        F.col("crowd").alias("group"), "id", "size", "component"
    ).distinct()


@dataclass(frozen=True)
class _SimilarityJoin:
    """The steps of a self-join over `texts` (`id`, `text`). Each is computed and materialized on first use."""

    texts: DataFrame
    similarity: Similarity
    chunk_shingles: int
    store: Materialize

    @cached_property
    def profiles(self) -> DataFrame:
        """One row per id: the `size`, `digest`, `bands` and `text_hash` of its largest set, and its input `rows`."""
        similarity = self.similarity

        def compute_profiles(texts: list[bytes]) -> Iterator[tuple]:
            for shingles in map(similarity.shingles, texts):
                bands = [
                    (band, tolerance)
                    for band, _, tolerance in similarity.bands(len(shingles))
                ]
                yield len(shingles), xxh3_128_digest(shingles) if bands else None, bands

        schema = (
            "size long, digest binary, bands array<struct<band: long, tolerance: long>>"
        )
        profiled = annotate(
            self.texts.withColumn("text_hash", F.xxhash64("text")),
            "text",
            schema,
            lambda: compute_profiles,
        )
        largest = F.max(F.struct("size", "digest", "text_hash", "bands")).alias(
            "largest"
        )
        return self.store(
            profiled.groupBy("id")
            .agg(largest, F.count("*").alias("rows"))
            .select("id", "rows", "largest.*")
        )

    @cached_property
    def membership(self) -> DataFrame:
        """Profiles with `representative`, the smallest id with an identical set. Empty sets are not deduplicated."""
        representatives = self.profiles.groupBy("digest").agg(
            F.min("id").alias("representative")
        )
        joined = salted_join(
            self.profiles, representatives, ["digest"], "left", spread_by=["id"]
        ).drop("digest")
        return self.store(
            joined.withColumn("representative", F.coalesce("representative", "id"))
        )

    @cached_property
    def suspects(self) -> DataFrame:
        """Candidate representatives (`id`, `size`, `text`) that share enough blocks to possibly have a match."""
        unique_block_counts = (
            _count_docs_per_key(self._blocks(self.texts))
            .filter(F.col("holders") == 1)
            .groupBy(
                F.col("first_holder").alias("id"),
                F.col("key").bitwiseAND(BAND_MASK).alias("band"),
            )
            .agg(F.count("*").alias("own"))
        )
        # The count for a duplicated id includes blocks from all of its rows, so it cannot be used for pruning.
        is_candidate = (F.coalesce("own", F.lit(0)) <= F.col("tolerance")) | (
            F.col("rows") > 1
        )
        representatives = self.membership.filter(
            F.col("id") == F.col("representative")
        ).select("*", F.inline("bands"))
        candidates = representatives.join(
            unique_block_counts, ["id", "band"], "left"
        ).filter(is_candidate)
        candidates = self.store(candidates.select("id", "text_hash", "size").distinct())
        hashed = self.texts.join(
            _select_ids(candidates, "id"), "id", "left_semi"
        ).withColumn("text_hash", F.xxhash64("text"))
        return self.store(hashed.join(candidates, ["id", "text_hash"]).distinct())

    def groups(self) -> DataFrame:
        """Assign candidates to groups with a pigeonhole join. Any two similar sets share at least one group.

        Blocks are ranked in one global order, so the rarest block that two similar sets share is skipped by neither.
        """
        blocks = self._blocks(self.suspects.select("id", "size", "text"))
        shared_blocks = salted_join(
            blocks,
            _count_docs_per_key(blocks).filter(F.col("holders") > 1),
            ["key"],
            "inner",
        )
        frequency_window = Window.partitionBy(
            "id", F.col("key").bitwiseAND(BAND_MASK)
        ).orderBy(F.desc("holders"), "key")
        return (
            shared_blocks.withColumn("position", F.row_number().over(frequency_window))
            .filter(F.col("position") > F.col("spare"))
            .select(
                F.col("first_holder").alias("group"),
                "id",
                "size",
                F.col("id").alias("component"),
            )
            .distinct()
        )

    def every_link(self) -> DataFrame:
        """Return all similar pairs of representatives."""
        plan = plan_across_chunks(
            self.store(self.groups()), F.lit(True), self.chunk_shingles
        )
        return find_similar_pairs(plan, self._suspect_texts, self.similarity).distinct()

    def components(self) -> DataFrame:
        """Return the connected `component` of each representative `node` that has at least one match.

        Only groups that span multiple chunks need a second pass.
        """
        plan = self.store(
            plan_within_chunks(self.store(self.groups()), self.chunk_shingles)
        )
        candidates = surviving(plan, self._sketches(), self.similarity)
        components = self._connect(
            self.store(
                verified_merges(candidates, self._suspect_texts, self.similarity)
            )
        )
        oversized = plan.filter("is_crowded").select("group", "id", "size")
        if oversized.isEmpty():
            return components
        labelled = oversized.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        )
        unresolved = self._unsettled(
            labelled.withColumn("component", F.coalesce("component", "id"))
        )
        if not unresolved.isEmpty():
            unresolved = self._unsettled(
                self._without_hopeless(
                    self.store(_merge_overlapping_groups(unresolved))
                )
            )
        if unresolved.isEmpty():
            return components
        merges = self.store(
            find_component_merges(
                self._held_shingles(unresolved), self.chunk_shingles, self.store
            )
        )
        return (
            components if merges.isEmpty() else self._connect(merges.union(components))
        )

    def _sketches(self) -> DataFrame:
        similarity = self.similarity

        def compute_sketches(texts: list[bytes]) -> Iterator[tuple[bytes]]:
            return zip(map(tile_sketch, map(similarity.shingles, texts)))

        return annotate(
            self._suspect_texts, "text", "sketch binary", lambda: compute_sketches
        ).drop("text")

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Keep the members of groups that still span multiple components, adding the group size as `members`."""
        has_multiple_components = F.min("component") < F.max("component")
        groups = (
            members.groupBy("group")
            .agg(F.when(has_multiple_components, F.count("*")).alias("members"))
            .dropna()
        )
        return self.store(salted_join(members, groups, ["group"], "inner"))

    def _held_shingles(self, oversized_groups: DataFrame) -> DataFrame:
        """Explode members into shingles, adding the `need` and `weight` terms of the overlap threshold.

        Similar sets share at least percent / (100 + percent) of the sum of their sizes.
        """
        percent = self.similarity.percent
        weight = F.lit(100 + self.similarity.percent).cast("long")
        return self._shingles(oversized_groups).withColumns(
            {"need": 2 * percent * F.col("size"), "weight": weight}
        )

    def _shingles(self, members: DataFrame) -> DataFrame:
        similarity = self.similarity
        texts = members.join(self._suspect_texts, "id")
        return _explode_keys(
            texts, lambda text: [(similarity.shingles(text).view(np.int64), 0)]
        )

    def _without_hopeless(self, oversized_groups: DataFrame) -> DataFrame:
        """Prune members that share too few shingles with the rest of their group to match any other member.

        This avoids pairwise comparison of the many pages that use one template but each have some unique words.
        """
        percent = self.similarity.percent
        size = F.col("size")
        unique_shingle_counts = (
            _count_docs_per_key(
                self._shingles(oversized_groups.select("group", "id")), "group"
            )
            .filter(F.col("holders") == 1)
            .groupBy("group", F.col("first_holder").alias("id"))
            .agg(F.count("*").alias("own"))
        )
        # Similar sets share at least percent / (100 + percent) of the sum of their sizes.
        max_match_size = (
            F.floor((size - F.coalesce("own", F.lit(0))) * (100 + percent) / percent)
            - size
        )
        members = self.store(
            oversized_groups.join(
                unique_shingle_counts, ["group", "id"], "left"
            ).withColumn("reach", max_match_size)
        )
        min_sizes = (
            members.filter(F.col("reach") >= size)
            .groupBy("group")
            .agg(F.min(size).alias("smallest"))
        )
        candidates = salted_join(members, min_sizes, ["group"], "inner").filter(
            F.col("reach") >= F.col("smallest")
        )
        return candidates.filter(F.col("reach") * 100 >= size * percent).select(
            *oversized_groups.columns
        )

    def _blocks(self, texts: DataFrame) -> DataFrame:
        similarity = self.similarity
        return _explode_keys(
            texts, lambda text: similarity.block_keys(similarity.shingles(text))
        )

    @property
    def _suspect_texts(self) -> DataFrame:
        return self.suspects.select("id", "text")

    def _connect(self, edges: DataFrame) -> DataFrame:
        return self.store(connected_components(edges, self.store, ordered_passes=3))


def _select_texts(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), utf8_bytes(text).alias("text")
    )
    return texts.filter(F.col("id").isNotNull())


def near_duplicate_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    chunk_shingles: int = CHUNK_SHINGLES,
    work_dir: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate documents.

    Returns one row per integer id with `n_shingles`, `component_id`, `representative_id` and `n_rows` (its input row
    count). `component_id` is the smallest id in the connected component of similar documents, and `representative_id`
    is the smallest id with an identical shingle set. The threshold is inclusive. Null and empty texts never match.
    Rows with a null id are dropped, and rows that share an id count as one document, using the largest set. Other
    columns are ignored. `chunk_shingles` controls per-task memory and never affects the result.
    """
    workspace = Workspace(documents.sparkSession, work_dir)
    with eager_shuffle_cleanup(workspace.spark), workspace.scratch() as materialize:
        join = _SimilarityJoin(
            _select_texts(documents, id_column, text),
            similarity,
            chunk_shingles,
            materialize,
        )
        components = join.components()
        min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
        labelled = salted_join(
            components, min_ids, ["component"], "inner"
        ).withColumnRenamed("node", "representative")
        clusters = salted_join(
            join.membership, labelled, ["representative"], "left"
        ).select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("smallest", "representative").alias("component_id"),
            F.col("representative").alias("representative_id"),
            F.col("rows").alias("n_rows"),
        )
        return workspace.materialize(clusters)


def similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    chunk_shingles: int = CHUNK_SHINGLES,
    work_dir: str | None = None,
) -> DataFrame:
    """Return all similar pairs of `near_duplicate_classes` representatives: `left_id` < `right_id`, and `jaccard`.

    The number of pairs grows quadratically with cluster size, so prefer `near_duplicate_classes` where it suffices.
    """
    workspace = Workspace(documents.sparkSession, work_dir)
    with eager_shuffle_cleanup(workspace.spark), workspace.scratch() as materialize:
        pairs = _SimilarityJoin(
            _select_texts(documents, id_column, text),
            similarity,
            chunk_shingles,
            materialize,
        ).every_link()
        return workspace.materialize(pairs)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    work_dir: str | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    If several rows share that id, the first in text order is kept. Rows with a null id are always kept, as is every
    id whose text has no words.
    """
    workspace = Workspace(documents.sparkSession, work_dir)
    join_key = F.col(id_column)
    clusters = near_duplicate_classes(
        documents, similarity, id_column=id_column, text=text, work_dir=work_dir
    )
    is_canonical = join_key == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1

    def filter_documents(condition: Column, how: str) -> DataFrame:
        id_alias = private_name("listed")
        ids = _select_ids(
            workspace.materialize(clusters.filter(condition).select(join_key)), id_alias
        )
        return documents.join(ids, join_key == F.col(id_alias), how)

    unique_df = filter_documents(~is_canonical | has_duplicate_id, "left_anti")
    if clusters.filter(is_canonical & has_duplicate_id).isEmpty():
        return unique_df
    rank_column = private_name("position")
    ranked_df = filter_documents(
        is_canonical & has_duplicate_id, "left_semi"
    ).withColumn(
        rank_column,
        F.row_number().over(
            Window.partitionBy(join_key).orderBy(F.asc_nulls_last(text))
        ),
    )
    return unique_df.union(ranked_df.filter(F.col(rank_column) == 1).drop(rank_column))
