"""Fingerprints for recovering the paragraph-level diff between two versions of a text, without Python UDFs.

A fingerprint is an invertible Bloom lookup table (Eppstein, Goodrich, Uyeda and Varghese, "What's the difference?",
2011) of a text's distinct paragraph digests. Each digest hashes to one cell in each of three rows; a cell stores a
count, the XOR of its digests, and the XOR of their checksums. Subtracting two tables cancels the shared paragraphs. A
pure cell (one with a single digest left) can be decoded directly, and removing its digest can make other cells pure.
If this peeling stalls, the tables were too small for the diff, and decoding is retried with wider ones.

Tables are sparse (only non-empty cells are stored), so their cost scales with the text rather than the table width.
The private helpers in this module take and return Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import private_name, text_or_empty

# Cells per row in a stored fingerprint, enough to decode about 30 differing paragraphs.
INITIAL_WIDTH = 16

# Each retry quadruples the row width. The final width far exceeds the paragraph count of any text.
MAX_RETRIES = 15

# Each round peels all pure cells at once. A table that needs more rounds is nearly full and is better retried wider.
PEEL_ROUNDS = 12


def _let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` so it is evaluated once, however often `body` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _cell_expr(position: str, count: str, digest: str, checksum: str) -> str:
    return f"named_struct('position', {position}, 'count', {count}, 'digest', {digest}, 'checksum', {checksum})"


def _cell_updates_expr(digests: str, width: str, count: str) -> str:
    """Build the cell updates for inserting (`count` 1) or deleting (`count` -1) the digests."""
    update = _cell_expr(
        f"r * {width} + pmod(xxhash64(d, r, {width}), {width})", count, "d", "hash(d)"
    )
    return (
        f"flatten(transform({digests}, d -> transform(array(0, 1, 2), r -> {update})))"
    )


def _build_table_expr(*updates: str) -> str:
    """Aggregate the updates by cell. Sorting them first avoids quadratic time on long texts."""
    is_run_start = (
        "get(sorted, i).position IS DISTINCT FROM get(sorted, i - 1).position"
    )
    merged_cell = _cell_expr(
        "c.position",
        "c.count + sorted[i].count",
        "c.digest ^ sorted[i].digest",
        "c.checksum ^ sorted[i].checksum",
    )
    totals = f"""transform(slice(bounds, 2, size(bounds)), (stop, run) -> IF(
        stop = bounds[run] + 1,
        sorted[stop - 1],
        aggregate(sequence(bounds[run], stop - 2), sorted[stop - 1], (c, i) -> {merged_cell})))"""
    runs = _let(
        "bounds", f"filter(sequence(0, size(sorted)), i -> {is_run_start})", totals
    )
    cells = _let("sorted", f"sort_array(concat({', '.join(updates)}))", runs)
    return f"filter({cells}, c -> c.count != 0 OR c.digest != 0)"


def _peel_expr(table: str, width: str) -> str:
    """Decode a difference table into `removed` and `added` digests, with `is_complete` set if it fully decoded."""

    def state_expr(cells: str, removed: str, added: str) -> str:
        return f"named_struct('cells', {cells}, 'removed', {removed}, 'added', {added})"

    def pure_digests_expr(count: str) -> str:
        return f"array_distinct(filter(state.cells, c -> c.count = {count} AND c.checksum = hash(c.digest)).digest)"

    remaining_cells = _build_table_expr(
        "state.cells",
        _cell_updates_expr("gone", width, "-1"),
        _cell_updates_expr("come", width, "1"),
    )
    next_state = state_expr(
        remaining_cells, "concat(state.removed, gone)", "concat(state.added, come)"
    )
    peel_round = _let(
        "gone",
        pure_digests_expr("1"),
        _let(
            "come",
            pure_digests_expr("-1"),
            f"IF(size(gone) + size(come) = 0, state, {next_state})",
        ),
    )
    empty_array = "CAST(array() AS array<long>)"
    return f"""aggregate(
        sequence(1, {PEEL_ROUNDS}),
        {state_expr(table, empty_array, empty_array)},
        (state, sweep) -> IF(size(state.cells) = 0, state, {peel_round}),
        state -> named_struct(
            'removed', sort_array(state.removed), 'added', sort_array(state.added),
            'width', {width}, 'is_complete', size(state.cells) = 0))"""


def _retry_decode_expr(first_attempt: str, old_digests: str, new_digests: str) -> str:
    # The difference in paragraph counts is a lower bound on the diff size, so skip widths below it.
    next_width = (
        f"greatest(attempt.width * 4, abs(size({old_digests}) - size({new_digests})))"
    )
    next_attempt = _peel_expr(
        _build_table_expr(
            _cell_updates_expr(old_digests, "wider", "1"),
            _cell_updates_expr(new_digests, "wider", "-1"),
        ),
        "wider",
    )
    retry = (
        f"IF(attempt.is_complete, attempt, {_let('wider', next_width, next_attempt)})"
    )
    return f"aggregate(sequence(1, {MAX_RETRIES}), {first_attempt}, (attempt, retry) -> {retry})"


def _write(digests: str) -> str:
    cells = _build_table_expr(_cell_updates_expr(digests, f"{INITIAL_WIDTH}L", "1"))
    serialized_cells = f"transform({cells}, c -> concat_ws(':', c.position, c.count, c.digest, c.checksum))"
    return f"concat_ws(' ', size({digests}), {serialized_cells})"


def _parse_fingerprint_expr(fingerprint: str, sign: str) -> str:
    fields = f"transform(slice(split({fingerprint}, ' '), 2, {3 * INITIAL_WIDTH}), written -> split(written, ':'))"
    return f"transform({fields}, f -> {_cell_expr('bigint(f[0])', f'{sign}int(f[1])', 'bigint(f[2])', 'int(f[3])')})"


def _fingerprint_diff_expr(old: str, new: str) -> str:
    return _peel_expr(
        _build_table_expr(
            _parse_fingerprint_expr(old, "+"), _parse_fingerprint_expr(new, "-")
        ),
        f"{INITIAL_WIDTH}L",
    )


def paragraph_digests(text: str | Column) -> Column:
    """Return the distinct `xxhash64` values of a text's paragraphs, defined as its trimmed, non-blank lines."""
    lines = F.transform(
        F.split(text_or_empty(text), r"[\r\n]+"), lambda line: F.trim(line)
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )


def add_fingerprints(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Add a `fingerprint` column: a bounded-length string of the distinct paragraph count followed by the cells.

    Texts with the same paragraphs have the same fingerprint, regardless of order or duplicates. A null or blank text
    has the fingerprint `0`.
    """
    digests_col = private_name("digests")
    with_digests = documents.withColumn(digests_col, paragraph_digests(text))
    return with_digests.withColumn("fingerprint", F.expr(_write(digests_col))).drop(
        digests_col
    )


def _add_diff_columns(
    df: DataFrame, diff_expr: str, old_paragraph_count: Column
) -> DataFrame:
    diff_col = private_name("difference")
    diff = F.col(diff_col)
    intersection_size = old_paragraph_count - F.size(diff["removed"])
    union_size = old_paragraph_count + F.size(diff["added"])
    columns = {
        field: diff[field] for field in ("removed", "added", "width", "is_complete")
    }
    columns["likeness"] = F.when(
        diff["is_complete"],
        F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0)),
    )
    return (
        df.withColumn(diff_col, F.expr(diff_expr)).withColumns(columns).drop(diff_col)
    )


def compare_fingerprints(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Decode the diff between two columns of stored fingerprints, without the original texts.

    Adds the sorted paragraph digests `removed` and `added`, the table `width`, and `is_complete`. For complete diffs,
    `likeness` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty. A null fingerprint is
    treated as an empty text.
    """
    fingerprints = {
        private_name("fingerprint"): F.coalesce(column, F.lit("0"))
        for column in (old_col, new_col)
    }
    old_paragraph_count = F.substring_index(next(iter(fingerprints)), " ", 1).cast(
        "int"
    )
    return _add_diff_columns(
        df.withColumns(fingerprints),
        _fingerprint_diff_expr(*fingerprints),
        old_paragraph_count,
    ).drop(*fingerprints)


def compare_versions(versions: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Fingerprint two text columns and decode their complete diff, without a shuffle.

    Adds `old_fingerprint`, `new_fingerprint` and the columns of `compare_fingerprints`. If the fingerprints are too
    small for the diff, retries with wider tables until peeling succeeds.
    """
    old_digests = private_name("old")
    new_digests = private_name("new")
    fingerprinted = versions.withColumns(
        {
            old_digests: paragraph_digests(old_col),
            new_digests: paragraph_digests(new_col),
        }
    )
    fingerprinted = fingerprinted.withColumns(
        {
            "old_fingerprint": F.expr(_write(old_digests)),
            "new_fingerprint": F.expr(_write(new_digests)),
        }
    )
    diff_expr = _retry_decode_expr(
        _fingerprint_diff_expr("old_fingerprint", "new_fingerprint"),
        old_digests,
        new_digests,
    )
    return _add_diff_columns(fingerprinted, diff_expr, F.size(old_digests)).drop(
        old_digests, new_digests
    )
