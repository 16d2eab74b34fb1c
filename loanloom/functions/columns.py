"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Maps (state, step) to the next state.
StateTransition = Callable[[Column, Column], Column]

STEPS_PER_BLOCK = 128


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated only once, however many times `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _scan(steps: Column, initial_state: Column, transition: StateTransition) -> Column:
    def append_next_state(states: Column, step: Column) -> Column:
        return F.array_append(states, transition(F.element_at(states, -1), step))

    return F.aggregate(
        steps,
        F.array_append(F.slice(F.array(initial_state), 1, 0), initial_state),
        append_next_state,
    )


def scan_states(
    steps: ColumnOrName, initial_state: Column, transition: StateTransition
) -> Column:
    """Compute a prefix scan: an array of `initial_state` followed by the state after each step.

    Appending to an array copies it, so the scan runs in blocks. The first pass computes each block's starting state,
    and the second computes the states within each block.
    """

    def split_into_blocks(all_steps: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(all_steps), F.lit(1)), F.lit(STEPS_PER_BLOCK)
        )
        return F.transform(
            starts, lambda start: F.slice(all_steps, start, STEPS_PER_BLOCK)
        )

    def scan_block(block: Column, start_state: Column) -> Column:
        return F.slice(_scan(block, start_state, transition), 2, STEPS_PER_BLOCK)

    def scan_all_blocks(blocks: Column) -> Column:
        leading_blocks = F.slice(blocks, 1, F.size(blocks) - 1)
        start_states = _scan(
            leading_blocks,
            initial_state,
            lambda state, block: F.aggregate(block, state, transition),
        )
        return F.concat(
            F.array(initial_state),
            F.flatten(F.zip_with(blocks, start_states, scan_block)),
        )

    return let(let(as_column(steps), split_into_blocks), scan_all_blocks)
