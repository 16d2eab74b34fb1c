"""Detect benchmark items in documents using a size-partitioned MinHash containment search.

The MinHash collision probability of two sets equals their Jaccard index, which is tiny for a short item inside a long
document. So, as in containment MinHash (Koslicki and Zabeti, 2019), only items are reduced to their smallest hashes,
and each document is checked for how many of those it contains. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller,
2016), items are partitioned by size, and each partition's upper bound determines its signature length. Items shorter
than one shingle get a partition per word count, and documents are also shingled at those widths.

1. A single corpus scan reduces each text to a sketch: the shingles that pass a Bloom filter built from all items.
2. Sketches are joined with signatures, and items with enough matching hashes become candidates.
3. The filter has no false negatives, so each candidate's exact containment is computed from the sketch.

The search never shuffles or stores document texts, and never collects the items to the driver, whatever their number.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.batches import annotate, text_digest, private_name, text_or_empty
from loanloom.llm.lookups import broadcast_if_small
from loanloom.llm.shingles import ngram_hashes, shingle_set, unicode_words, word_hashes
from loanloom.operators.joins import salted_join
from loanloom.storage.workspace import Materialize, Workspace, eager_shuffle_cleanup

# The Bloom filter has one 64-bit cell per shingle, up to this limit. A higher load only makes sketches longer.
MAX_FILTER_CELLS = 2**23

# Offsets of the 6-bit fields in a shingle's hash. Each field selects one bit to set in the shingle's cell.
_BIT_FIELDS = (0, 6, 12, 18)


@dataclass(frozen=True)
class _Sketcher:
    """Builds text sketches from the items' Bloom filter (`cells`) and shingle `widths`."""

    cells: np.ndarray
    widths: Sequence[int]

    @classmethod
    def of_items(cls, items: DataFrame, max_cells: int) -> "_Sketcher":
        num_shingles, widths = items.agg(F.sum("size"), F.collect_set("width")).first()
        cells = np.zeros(min(max_cells, max(num_shingles or 0, 2**16)), np.int64)
        shingle = F.col("shingle")
        bit_positions = (
            F.shiftright(shingle, offset).bitwiseAND(63).cast("int")
            for offset in _BIT_FIELDS
        )
        mask = reduce(
            Column.bitwiseOR,
            (
                F.call_function("shiftleft", F.lit(1).cast("long"), bit)
                for bit in bit_positions
            ),
        )
        shingles = items.select(F.explode("shingles").alias("shingle"))
        cell_masks = (
            shingles.groupBy(F.shiftrightunsigned(shingle, 32) % len(cells))
            .agg(F.bit_or(mask))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells.view(np.uint64), widths)

    def describe(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray]]:
        """Yield each text's sketch: all shingles it shares with any item, plus a few Bloom filter false positives."""
        for words in map(word_hashes, map(unicode_words, texts)):
            shingles = np.concatenate(
                [words[:0], *(ngram_hashes(words, width) for width in self.widths)]
            )
            cells = self.cells[(shingles >> 32) % len(self.cells)]
            hits = reduce(
                np.bitwise_and,
                (cells >> (shingles >> offset & 63) for offset in _BIT_FIELDS),
            )
            yield (sorted(set(shingles[hits & 1 == 1].view(np.int64).tolist())),)


def _build_item_shingle_sets(items: DataFrame, width: int) -> DataFrame:
    """Deduplicate items, drop those without words, and add a surrogate key (`item`), `shingles`, `size` and `width`."""

    def shingle_batch(texts: list[bytes]) -> Iterator[tuple]:
        for words in map(unicode_words, texts):
            yield shingle_set(words, width).view(np.int64), min(width, len(words))

    distinct_items = items.select(
        "item_id", text_or_empty("text").alias("text")
    ).distinct()
    shingled = annotate(
        distinct_items, "text", "shingles array<long>, width int", lambda: shingle_batch
    ).filter(F.col("width") > 0)
    return shingled.drop("text").withColumns(
        {"size": F.size("shingles"), "item": F.monotonically_increasing_id()}
    )


def _max_missing_shingles(size: Column, percent: int) -> Column:
    return F.call_function("div", size.cast("long") * (100 - percent), F.lit(100))


def signature_length(size: Column, percent: int) -> Column:
    """Return one more than the number of shingles a match may miss at the partition's upper bound (a power of two)."""
    upper_bound = F.pow(2, F.length(F.bin(size - 1)))
    return F.least(_max_missing_shingles(upper_bound, percent) + 1, size)


def _build_signatures(items: DataFrame, percent: int) -> DataFrame:
    """Return one row per `item` and signature `shingle`, with the minimum number of hits for a match (`needed`).

    Shingles shared by several items rank last, so a common instruction does not turn all of them into candidates.
    """
    shingles = items.select("item", "size", F.explode("shingles").alias("shingle"))
    length = F.col("length")
    with_counts = salted_join(
        shingles, shingles.groupBy("shingle").count(), ["shingle"], "inner"
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy("count", "shingle"))
    ranked = with_counts.withColumns(
        {"rank": rank, "length": signature_length(F.col("size"), percent)}
    )
    min_hits = length - _max_missing_shingles(F.col("size"), percent)
    return ranked.filter(F.col("rank") <= length).select(
        "shingle", "item", min_hits.alias("needed")
    )


def _candidates(held: DataFrame, signatures: DataFrame) -> DataFrame:
    hit_counts = (
        held.join(broadcast_if_small(signatures), "shingle")
        .groupBy("digest", "item", "needed")
        .count()
    )
    return hit_counts.filter(F.col("count") >= F.col("needed")).select("digest", "item")


def _find_matches(
    texts: DataFrame,
    items: DataFrame,
    percent: int,
    max_cells: int,
    materialize: Materialize,
) -> DataFrame:
    """Return the `digest` and `matches` of each distinct text with at least one match."""
    sketcher = _Sketcher.of_items(items, max_cells)
    sketched = annotate(
        texts, "text", "sketch array<long>", lambda: sketcher.describe
    ).filter(F.size("sketch") > 0)
    sketches = materialize(
        sketched.select(text_digest("text").alias("digest"), "sketch").distinct()
    )
    text_shingles = sketches.select("digest", F.explode("sketch").alias("shingle"))
    match = F.struct("item_id", (F.col("count") / F.col("size")).alias("containment"))
    return (
        _candidates(text_shingles, materialize(_build_signatures(items, percent)))
        .join(broadcast_if_small(items, F.col("size")), "item")
        .select(
            "digest", "item", "item_id", "size", F.explode("shingles").alias("shingle")
        )
        .join(text_shingles, ["digest", "shingle"], "left_semi")
        .groupBy("digest", "item", "item_id", "size")
        .count()
        .filter(
            F.col("size") - F.col("count")
            <= _max_missing_shingles(F.col("size"), percent)
        )
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )


def _search_documents(
    documents: DataFrame,
    items: DataFrame,
    text: str,
    *,
    width: int = 5,
    percent: int = 80,
    most_filter_cells: int = MAX_FILTER_CELLS,
    work_dir: str | None = None,
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    workspace = Workspace(documents.sparkSession, work_dir)
    texts = documents.select(text).toDF("text")
    with eager_shuffle_cleanup(workspace.spark), workspace.scratch() as materialize:
        matches = _find_matches(
            texts,
            materialize(_build_item_shingle_sets(items, width)),
            percent,
            most_filter_cells,
            materialize,
        )
        return broadcast_if_small(workspace.materialize(matches), F.size("matches"))


def find_benchmark_items(
    documents: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    output: str = "matches",
    **search_options,
) -> DataFrame:
    """Add an `output` column with a sorted array of (`item_id`, `containment`) for the items found in each text.

    `items` has the columns `item_id` and `text`. A document matches an item if it contains at least `percent` (default
    80) of the item's distinct shingles of `width` (default 5) words, ignoring case and punctuation. Shorter items must
    appear in full, and items without words never match. There are no false negatives. Duplicate items count once, and
    `item_id` may be null. Null or empty texts have no matches.

    `most_filter_cells` controls task memory and never affects the result. The search is materialized in `work_dir`.
    """
    digest_col = private_name("digest")
    matches_col = private_name("found")
    matches = _search_documents(documents, items, text, **search_options).toDF(
        digest_col, matches_col
    )
    joined = documents.join(matches, text_digest(text) == F.col(digest_col), "left")
    return joined.withColumn(output, F.coalesce(matches_col, F.array())).drop(
        digest_col, matches_col
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, *, text: str = "text", **search_options
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. Accepts the options of `find_benchmark_items`."""
    digest_col = private_name("digest")
    contaminated = _search_documents(documents, items, text, **search_options).select(
        F.col("digest").alias(digest_col)
    )
    return documents.join(
        contaminated, text_digest(text) == F.col(digest_col), "left_anti"
    )
