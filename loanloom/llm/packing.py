"""Pack documents into training sequences of several context sizes, and group the sequences into balanced steps.

This follows hierarchical balance packing (Yao et al., 2025). Documents are tokenized once, split at the longest
context size, and hash-partitioned into shards of bounded size. Within each shard:

1. Each piece is assigned to the shortest tier that fits it.
2. Tiers are packed longest first, using first-fit decreasing.
3. The space left in a sequence is filled with whole pieces from shorter tiers, and finally by splitting a piece.
4. Each tier's sequences are grouped into steps of similar attention cost, and each step is balanced across ranks.

As a result, only the last sequence of a shard can be shorter than its context size.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm.batches import iter_slices, utf8_bytes
from loanloom.llm.tokenization import (
    ID_BYTES,
    id_bytes,
    read_tokenizer_file,
    build_text_encoder,
)
from loanloom.operators.copies import collapse_duplicates, expand_copies
from loanloom.storage.workspace import Workspace

# Bytes of text that one task packs at a time.
SHARD_BYTES = 8 * 2**20

# Bytes of text that one task tokenizes at a time. Larger batches contain more repeats of each distinct word.
TOKENIZED_BYTES = 48 * 2**20

_BYTES_PER_ROW = 128
_IDS_PER_SHARD = 2**32


def _long_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.int64()) for name in names]


_WINDOW_SCHEMA = pa.schema(
    [*_long_fields("doc_id", "doc_tokens", "start"), ("ids", pa.binary())]
)
_NUMBERED_WINDOW_SCHEMA = pa.schema([*_WINDOW_SCHEMA, *_long_fields("copy")])
_PIECE_SCHEMA = pa.schema(
    [
        *_WINDOW_SCHEMA,
        *_long_fields(
            "length", "sequence_id", "offset", "context_size", "step_id", "rank"
        ),
    ]
)


@dataclass(frozen=True)
class PackingLayout:
    """Context sizes in ascending order, and the training step shape: `ranks` ranks with `rank_tokens` tokens each."""

    tiers: tuple[int, ...] = (512, 1024, 2048, 4096)
    ranks: int = 8
    rank_tokens: int = 4096

    def __post_init__(self):
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or self.tiers[0] < 1
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.ranks < 1 or self.rank_tokens < self.tiers[-1]:
            raise ValueError(
                "a step needs at least one rank, with room for the longest sequence"
            )


class Piece(NamedTuple):
    """A slice of `length` tokens starting at offset `skip` in the shard's window at index `window`."""

    length: int
    window: int
    skip: int = 0


def _fill_sequence(pending: list[Piece], capacity: int) -> list[Piece]:
    """Pop the pieces for one sequence from `pending`, which must be sorted by length.

    Always takes the longest piece that fits, so the sequence's own tier is used before progressively shorter ones.
    """
    sequence = []
    while capacity and pending:
        if num_fitting := bisect_right(pending, capacity, key=attrgetter("length")):
            piece = pending.pop(num_fitting - 1)
        else:
            shortest = pending.pop(0)
            piece = shortest._replace(length=capacity)
            insort(
                pending,
                Piece(
                    shortest.length - capacity,
                    shortest.window,
                    shortest.skip + capacity,
                ),
            )
        sequence.append(piece)
        capacity -= piece.length
    return sequence


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack windows of the given lengths into sequences, keyed by context size."""
    pending = sorted(Piece(length, window) for window, length in enumerate(lengths))
    sequences = {size: [] for size in tiers}
    for size, next_shorter in reversed(list(zip(tiers, (0, *tiers)))):
        while pending and pending[-1].length > next_shorter:
            sequences[size].append(_fill_sequence(pending, size))
    return sequences


def attention_cost(sequence: Sequence[Piece]) -> int:
    """Return the relative cost of a sequence, assuming attention does not cross piece boundaries."""
    return sum(piece.length**2 for piece in sequence)


def balance_steps(
    sequences: list[list[Piece]], ranks: int, per_rank: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Group sequences of similar cost into steps, assigning each to the least loaded rank with a free slot."""
    sorted_sequences = sorted(sequences, key=attention_cost, reverse=True)
    for start in range(0, len(sorted_sequences), ranks * per_rank):
        loads, free_slots, step = [0] * ranks, [per_rank] * ranks, []
        for sequence in sorted_sequences[start : start + ranks * per_rank]:
            rank = min(
                (rank for rank in range(ranks) if free_slots[rank]),
                key=loads.__getitem__,
            )
            loads[rank] += attention_cost(sequence)
            free_slots[rank] -= 1
            step.append((rank, sequence))
        yield step


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _pack_shard(shard: pa.Table, layout: PackingLayout) -> Iterator[tuple]:
    # Rows arrive in arbitrary order, so sort them to make a retried task produce the same sequences.
    sorted_shard = shard.sort_by([(name, "ascending") for name in _WINDOW_SCHEMA.names])
    doc_ids, doc_tokens, starts, ids = (
        sorted_shard[name].to_pylist() for name in _WINDOW_SCHEMA.names
    )
    sequence_id = step_id = shard["shard"][0].as_py() * _IDS_PER_SHARD
    for size, sequences in pack_tiers(
        [len(window) // ID_BYTES for window in ids], layout.tiers
    ).items():
        for step in balance_steps(sequences, layout.ranks, layout.rank_tokens // size):
            for rank, sequence in step:
                offset = 0
                for length, row, skip in sequence:
                    piece_ids = ids[row][skip * ID_BYTES : (skip + length) * ID_BYTES]
                    placement = sequence_id, offset, size, step_id, rank
                    yield doc_ids[row], doc_tokens[row], starts[
                        row
                    ] + skip, piece_ids, length, *placement
                    offset += length
                sequence_id += 1
            step_id += 1


def _tokenize_into_windows(
    texts_df: DataFrame, tokenizer: bytes, end_id: int, max_length: int
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_text_encoder(tokenizer)
        end_token = id_bytes([end_id])
        window_bytes = max_length * ID_BYTES
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], TOKENIZED_BYTES)
        ):
            encoded = (
                ids + end_token for ids in encode(chunk["text"].cast(pa.binary()))
            )
            for rows in iter_slices(chunk["text"]):
                doc_ids, copy_numbers = (
                    chunk[name][rows].to_pylist() for name in ("doc_id", "copy")
                )
                windows = [
                    (
                        doc_id,
                        len(ids) // ID_BYTES,
                        offset // ID_BYTES,
                        ids[offset : offset + window_bytes],
                        copy_number,
                    )
                    for doc_id, copy_number, ids in zip(doc_ids, copy_numbers, encoded)
                    for offset in range(0, len(ids), window_bytes)
                ]
                yield _record_batch(windows, _NUMBERED_WINDOW_SCHEMA)

    return texts_df.mapInArrow(tokenize, from_arrow_schema(_NUMBERED_WINDOW_SCHEMA))


def _plan_shards(
    texts_df: DataFrame, shard_bytes: int, work_dir: str | None
) -> tuple[int, DataFrame]:
    """Return the shard count and the texts with a `copy` salt that spreads duplicate rows round-robin across shards.

    Identical rows hash to the same shard, which causes skew. Rows whose duplicates exceed a quarter of a shard are
    therefore collapsed and re-expanded with copy numbers. All other rows get copy 0 and keep their hashed shard.
    """
    hashed_df = texts_df.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    row_bytes = F.length("text").cast("long") + _BYTES_PER_ROW
    sizes_df = hashed_df.groupBy("row_hash").agg(
        F.sum(row_bytes).alias("bytes"),
        (F.sum(row_bytes) - F.max(row_bytes) > shard_bytes / 4).alias("is_crowded"),
    )
    total_bytes, has_skew = sizes_df.agg(
        F.sum("bytes"), F.bool_or("is_crowded")
    ).first()
    num_shards = ceil((total_bytes or 1) / shard_bytes)
    default_copy = F.lit(0).cast("long")
    if not has_skew:
        return num_shards, texts_df.withColumn("copy", default_copy)
    hot_keys_df = Workspace(texts_df.sparkSession, work_dir).materialize(
        sizes_df.where("is_crowded").select("row_hash")
    )
    regular_df, skewed_df = (
        hashed_df.join(hot_keys_df, "row_hash", how).drop("row_hash")
        for how in ("left_anti", "left_semi")
    )
    return num_shards, regular_df.withColumn("copy", default_copy).unionByName(
        expand_copies(collapse_duplicates(skewed_df), number_as="copy")
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    layout: PackingLayout = PackingLayout(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    work_dir: str | None = None,
) -> DataFrame:
    """Tokenize each document with a JSON tokenizer, append `end_id`, and return one row per packed piece.

    Each piece has an integer `doc_id`, `doc_tokens`, its `start` in the document, its `length`, and its `ids` as
    little-endian unsigned 32-bit integers. `sequence_id` and `offset` give its position, and `context_size`,
    `step_id` and `rank` describe its sequence. Sequence and step ids are unique but not consecutive.

    Every token of every row appears in exactly one piece: null or empty text yields only `end_id`, duplicate rows are
    packed once per occurrence, and a null id stays null. Other columns are ignored. The result does not depend on
    input order or partitioning; ties between pieces of equal length are broken by id.
    """
    texts_df = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), utf8_bytes(text).alias("text")
    )
    num_shards, salted_df = _plan_shards(texts_df, shard_bytes, work_dir)
    windows_df = _tokenize_into_windows(
        salted_df, read_tokenizer_file(tokenizer_file), end_id, layout.tiers[-1]
    )

    def pack(shard: pa.Table) -> pa.Table:
        return pa.table(_record_batch(list(_pack_shard(shard, layout)), _PIECE_SCHEMA))

    base_shard = F.pmod(F.xxhash64(*_WINDOW_SCHEMA.names), F.lit(num_shards))
    sharded_df = windows_df.withColumn(
        "shard", (base_shard + F.col("copy")) % num_shards
    ).drop("copy")
    return sharded_df.groupBy("shard").applyInArrow(
        pack, from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_sequences(pieces_df: DataFrame, pad_id: int) -> DataFrame:
    """Return one training row per sequence, with its `ids` padded to the context size and its piece `offsets`."""
    group_keys = ("sequence_id", "context_size", "step_id", "rank")
    sequences_df = pieces_df.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    padding = F.unhex(
        F.repeat(
            F.lit(id_bytes([pad_id]).hex()), F.col("context_size") - F.col("n_tokens")
        )
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences_df.select(
        *group_keys, "n_tokens", offsets, F.concat(ids, padding).alias("ids")
    )
