"""Per-key running state folded by user functions.

``fold_by_key`` keeps one state tuple per key across micro-batches. Each task
first folds its own rows: ``step(key, chunk, state)`` takes a key's rows of one
Arrow batch and returns the new partial state. Only partial states are
shuffled, so a key that makes up half the stream costs a row per task, and
``merge(key, state, partial)`` adds them to the stored state. ``emit(key,
state)`` then gives the output tuples for the key. State is stored in the
query checkpoint, so a restart continues from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

Step = Callable[[tuple, pd.DataFrame, tuple | None], tuple]
Merge = Callable[[tuple, tuple | None, tuple], tuple]
Emit = Callable[[tuple, tuple], list[tuple]]

# Partial states that a task holds before it hands them on.
HELD_KEYS = 100_000


def partial_states(rows: DataFrame, keys: Sequence[str], step: Step, state_schema: str) -> DataFrame:
    """Rows folded in their tasks: the key columns and the columns of the partial state."""
    state = T.StructType.fromDDL(state_schema)
    schema = T.StructType([*[rows.schema[k] for k in keys], *state.fields])
    names = schema.fieldNames()

    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, tuple] = {}
        for chunk in chunks:
            for key, own in chunk.groupby(list(keys), sort=False, dropna=False):
                held[key] = step(key, own, held.get(key))
            if len(held) >= HELD_KEYS:
                yield pd.DataFrame([(*k, *s) for k, s in held.items()], columns=names)
                held = {}
        yield pd.DataFrame([(*k, *s) for k, s in held.items()], columns=names)

    return rows.mapInPandas(run, schema)


def fold_by_key(stream: DataFrame, keys: Sequence[str], step: Step, merge: Merge, emit: Emit,
                output_schema: str, state_schema: str) -> DataFrame:
    """Streaming DataFrame of the rows emitted per changed key; write it with
    ``outputMode("update")``. Keys and state columns need different names."""
    names = T.StructType.fromDDL(output_schema).fieldNames()
    parts = T.StructType.fromDDL(state_schema).fieldNames()

    def apply(key, chunks, state):
        current = state.get if state.exists else None
        for chunk in chunks:
            for partial in chunk[parts].itertuples(index=False, name=None):
                current = merge(key, current, partial)
        state.update(current)
        yield pd.DataFrame(emit(key, current), columns=names)

    return partial_states(stream, keys, step, state_schema).groupBy(*keys).applyInPandasWithState(
        apply, output_schema, state_schema, "Update", GroupStateTimeout.NoTimeout)


def count_step(key: tuple, chunk: pd.DataFrame, state: tuple | None) -> tuple:
    """Running count: the state is (total,)."""
    return ((state[0] if state else 0) + len(chunk),)


def merge_counts(key: tuple, state: tuple | None, partial: tuple) -> tuple:
    """Sum of two running counts."""
    return ((state[0] if state else 0) + partial[0],)


def emit_total(key: tuple, state: tuple) -> list[tuple]:
    """One row: the key columns followed by the total."""
    return [(*key, state[0])]
