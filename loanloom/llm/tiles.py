"""Run pairwise comparisons within arbitrarily large groups, using tiles of bounded size.

`members` always has the columns `group`, `id`, `size` (shingle count) and `component` (the member's connected component
so far). Each group is hash-partitioned by id into chunks, and a tile is a pair of chunks. A plan assigns each member
its `tiles`, each of which records the two chunks to compare and which of them contains the member.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm.parity import Similarity, build_parity_sketch, hamming_distances
from loanloom.operators.joins import salted_join

# Fixed per-member overhead, in shingles. It bounds a chunk's row count even when the shingle sets are small.
MEMBER_WEIGHT = 256

# Approximate number of members per group that are replicated to all of its chunks.
NUM_ANCHORS = 8

SHINGLES_PER_BLOCK = 8

_EDGE_SCHEMA = pa.schema([("source", pa.int64()), ("target", pa.int64())])
_LINK_SCHEMA = pa.schema(
    [("left_id", pa.int64()), ("right_id", pa.int64()), ("jaccard", pa.float64())]
)


def _chunk_count(chunk_shingles: int, condition: Column | bool = True) -> Column:
    weight = F.when(
        F.lit(condition), F.least(F.col("size") + MEMBER_WEIGHT, F.lit(chunk_shingles))
    ).otherwise(0)
    return F.ceil(F.sum(weight) / chunk_shingles)


def _tile_key(chunk: Column, other: Column) -> Column:
    return F.struct(
        F.least(chunk, other).alias("left"),
        F.greatest(chunk, other).alias("right"),
        chunk.alias("chunk"),
    )


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def plan_within_chunks(members: DataFrame, chunk_shingles: int) -> DataFrame:
    """Plan comparisons within each chunk. This is linear work and fully resolves single-chunk groups.

    Members of multi-chunk groups are flagged `is_crowded`. Anchors connect a group's chunks, so that a cluster of
    near-duplicates forms a single component regardless of its size.
    """
    totals = members.groupBy("group").agg(
        F.count("*").alias("members"), _chunk_count(chunk_shingles).alias("chunks")
    )
    num_chunks = F.col("chunks")
    is_anchor = F.pmod(F.xxhash64("group", "id"), F.col("members")) < NUM_ANCHORS
    chunk_ids = F.when(is_anchor, _index_range(num_chunks)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), num_chunks))
    )
    return salted_join(
        members, totals.where(F.col("members") > 1), ["group"], "inner"
    ).select(
        *members.columns,
        (num_chunks > 1).alias("is_crowded"),
        F.transform(chunk_ids, lambda chunk: _tile_key(chunk, chunk)).alias("tiles"),
    )


def plan_across_chunks(
    members: DataFrame, is_open: Column, chunk_shingles: int
) -> DataFrame:
    """Plan comparisons of each open (unresolved) member with its whole group. Pairs of settled members are skipped."""
    totals = members.groupBy("group").agg(
        _chunk_count(chunk_shingles, is_open).alias("open"),
        _chunk_count(chunk_shingles, ~is_open).alias("settled"),
    )
    open_chunks = F.col("open")
    settled_chunks = F.col("settled")
    id_hash = F.xxhash64("id")
    chunk = F.when(is_open, F.pmod(id_hash, open_chunks)).otherwise(
        open_chunks + F.pmod(id_hash, settled_chunks)
    )
    other_chunks = _index_range(
        F.when(is_open, open_chunks + settled_chunks).otherwise(open_chunks)
    )
    return salted_join(
        members, totals.where(open_chunks > 0), ["group"], "inner"
    ).select(
        *members.columns,
        F.transform(other_chunks, lambda other: _tile_key(chunk, other)).alias("tiles"),
    )


def tile_sketch(shingles: np.ndarray) -> bytes:
    """Serialize a set's parity sketch. Its word count is a power of two, so any two can be folded to equal length."""
    return build_parity_sketch(
        shingles, 1 << (len(shingles) // SHINGLES_PER_BLOCK).bit_length()
    ).tobytes()


def surviving(
    plan: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune a within-chunk plan, keeping each member only in tiles where its `sketch` has a candidate match.

    Sketches are much smaller than texts, so filtering on them first avoids shuffling texts that are not needed.
    """

    def prune_tile(members: pa.Table) -> pa.Table:
        sizes = members["size"].to_numpy()
        arrays = [np.frombuffer(s, np.uint64) for s in members["sketch"].to_pylist()]
        num_blocks = min(map(len, arrays))
        has_candidate = np.zeros(len(arrays), bool)
        folded = np.stack(
            [
                np.bitwise_xor.reduce(sketch.reshape(num_blocks, -1), axis=1)
                for sketch in arrays
            ]
        )
        for row in range(len(arrays)):
            if not has_candidate[row]:
                is_candidate = similarity.permits(
                    hamming_distances(folded, folded[row]), sizes + sizes[row]
                )
                has_candidate |= is_candidate & (is_candidate.sum() > 1)
        return members.filter(has_candidate).select(
            ["group", "id", "component", "chunk"]
        )

    tiled = plan.join(sketches, "id").select(
        "group", "id", "component", "size", "sketch", F.inline("tiles")
    )
    pruned = tiled.groupBy("group", "chunk").applyInArrow(
        prune_tile, "group long, id long, component long, chunk long"
    )
    return pruned.withColumn(
        "tiles", F.array(_tile_key(F.col("chunk"), F.col("chunk")))
    ).drop("chunk")


class _Tile:
    """Shingle sets and parity sketches for the members of one tile."""

    def __init__(self, members: pa.Table, similarity: Similarity):
        self.similarity = similarity
        self.ids, self.components, chunks = (
            members[name].to_numpy() for name in ("id", "component", "chunk")
        )
        self.is_left, self.is_right = (
            chunks == members[side].to_numpy() for side in ("left", "right")
        )
        self.sets = [similarity.shingles(text) for text in members["text"].to_pylist()]
        self.sizes = np.array([len(shingles) for shingles in self.sets])
        num_blocks = int(self.sizes.mean()) // SHINGLES_PER_BLOCK + 1
        self.sketches = np.stack(
            [build_parity_sketch(shingles, num_blocks) for shingles in self.sets]
        )

    def links(self) -> pa.Table:
        """Return all similar pairs in the tile."""
        pairs = [
            dict(zip(_LINK_SCHEMA.names, (*sorted(self.ids[[row, other]]), jaccard)))
            for row, candidates in self._candidates(self.ids)
            for other in candidates
            if (
                jaccard := self.similarity.verified_jaccard(
                    self.sets[row], self.sets[other]
                )
            )
        ]
        return pa.Table.from_pylist(pairs, _LINK_SCHEMA)

    def merges(self) -> pa.Table:
        """Merge components connected by similar pairs, and return edges from each to the smallest id it merged with."""
        labels = self.components.copy()
        for row, candidates in self._candidates(labels):
            while len(candidates):
                other, candidates = candidates[0], candidates[1:]
                if self.similarity.verified_jaccard(self.sets[row], self.sets[other]):
                    min_label, max_label = sorted(labels[[row, other]])
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        edges = np.stack([self.components, labels])[:, self.components != labels]
        return pa.table(list(edges), _EDGE_SCHEMA)

    def _candidates(self, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left member with the right members that have a different label and pass the Hamming filter."""
        is_pending = self.is_right.copy()
        for row in np.flatnonzero(self.is_left):
            is_pending[row] = False
            others = np.flatnonzero(is_pending & (labels != labels[row]))
            distances = hamming_distances(self.sketches[others], self.sketches[row])
            yield row, others[
                self.similarity.permits(distances, self.sizes[others] + self.sizes[row])
            ]


def _apply_per_tile(
    plan: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    func: Callable[[_Tile], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    def process_tile(members: pa.Table) -> pa.Table:
        return func(_Tile(members, similarity))

    tiled = plan.join(texts, "id").select(
        "group", "id", "component", "text", F.inline("tiles")
    )
    return tiled.groupBy("group", "left", "right").applyInArrow(
        process_tile, from_arrow_schema(schema)
    )


def find_similar_pairs(
    plan: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Execute a plan and return `left_id`, `right_id` and `jaccard` for each similar pair, once per tile it is in."""
    return _apply_per_tile(plan, texts, similarity, _Tile.links, _LINK_SCHEMA)


def verified_merges(
    plan: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Execute a plan and return only merge edges, each from a `source` component to a `target` with a smaller id.

    Members that are already connected are not compared, and each tile emits fewer rows than it has members.
    """
    return _apply_per_tile(plan, texts, similarity, _Tile.merges, _EDGE_SCHEMA)
