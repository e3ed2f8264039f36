"""Per-key throttling: emit at most one row per cooldown interval and suppress the rest.

Whether a row is emitted depends on the last emitted row, which is inherently sequential. However,
a time block depends on earlier rows only through the cooldown remaining at its start, which has few
possible values. Each block therefore independently computes a state transition table for those values,
and only these small tables are composed: first within each span of blocks, then across spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.functions.times import floor_div

_BLOCKS_PER_SPAN = 128


def throttle(
    df: DataFrame, keys: Sequence[str], slot_col: str, wait: int, block_size: int = 360
) -> DataFrame:
    """Return the keys and ``slot_col`` of each emitted row, with the number of rows it ``suppressed``.

    A row is emitted if its integer slot, which must be unique per key, is at least ``wait`` after
    the last emitted slot. Suppressed rows do not extend the cooldown.
    """

    def apply_slot(last_emitted: Column, next_slot: Column) -> Column:
        return F.when(next_slot >= last_emitted + wait, next_slot).otherwise(
            last_emitted
        )

    def apply_segment(last_emitted: Column, segment: Column) -> Column:
        lag = F.least(segment["start"] - last_emitted, F.lit(wait))
        return F.element_at(segment["outcomes"], lag.cast("int"))

    def build_segments(
        children: DataFrame, position_col: str, size: int, item: Column, merge
    ) -> DataFrame:
        """Group into segments. ``outcomes[k]`` is the last emitted slot, given one k + 1 slots before the start."""
        lags = F.sequence(F.lit(1), F.lit(wait))
        return (
            children.groupBy(
                *keys, (floor_div(F.col(position_col), size) * size).alias("start")
            )
            .agg(F.sort_array(F.collect_list(item)).alias("chain"))
            .withColumn(
                "outcomes",
                F.transform(
                    lags, lambda lag: F.aggregate("chain", F.col("start") - lag, merge)
                ),
            )
        )

    def get_entry_states(chains: DataFrame, initial: Column) -> DataFrame:
        """Return the last slot emitted before each segment in the chains."""
        starts = F.col("chain.start").alias("start")
        states = _scan(F.col("chain"), initial, apply_segment).alias("entry")
        return chains.select(*keys, F.inline(F.arrays_zip(starts, states)))

    segment = F.struct("start", "outcomes")
    join_keys = [*keys, "start"]
    blocks = build_segments(df, slot_col, block_size, F.col(slot_col), apply_slot)
    spans = build_segments(
        blocks, "start", block_size * _BLOCKS_PER_SPAN, segment, apply_segment
    )
    timelines = spans.groupBy(*keys).agg(
        F.sort_array(F.collect_list(segment)).alias("chain")
    )
    block_states = get_entry_states(
        spans.join(
            get_entry_states(timelines, F.col("chain")[0]["start"] - wait), join_keys
        ),
        F.col("entry"),
    )
    emitted_slots = F.slice(
        _scan(F.col("chain"), F.col("entry"), apply_slot), 2, block_size
    )
    return (
        blocks.join(block_states, join_keys)
        .select(*keys, F.explode(emitted_slots).alias(slot_col))
        .groupBy(*keys, slot_col)
        .agg((F.count("*") - 1).alias("suppressed"))
    )


def _scan(items: Column, initial: Column, merge) -> Column:
    """Compute a prefix scan: the initial state, followed by the state after each item."""
    return F.aggregate(
        items,
        F.array(initial).cast("array<bigint>"),
        lambda states, item: F.concat(
            states, F.array(merge(F.element_at(states, -1), item))
        ),
    )
