"""Running aggregates over ordered groups of any size.

A plain window sends a whole group to one task, which fails for a team or player that holds a
large share of all rows. Here the rows are range-partitioned by group *and* sort order into evenly
sized slices. Windows run within a slice, and the final state of earlier slices is carried forward.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoopmart.operators.joins import join_null_safe
from hoopmart.operators.sizing import broadcast_if_small
from hoopmart.storage.scratch import checkpoint

_SLICE = "_slice"
_IS_SLICE_END = "_ends_slice"


class RunningAggregate(NamedTuple):
    """Functions that compute a running aggregate across slices.

    ``within`` computes the state at each row of a slice. ``carry`` merges the final states of a
    group's earlier slices. ``combine`` produces the result from both; the carried value is null in
    a group's first slice.
    """

    within: Callable[[WindowSpec], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build a cumulative sum of a non-null value, including the current row."""
    return RunningAggregate(
        within=lambda rows: F.sum(value).over(_cumulative_frame(rows, 0)),
        carry=lambda total, carry_window: F.sum(total).over(
            _cumulative_frame(carry_window, -1)
        ),
        combine=lambda total, carried: total + F.coalesce(carried, F.lit(0)),
    )


def last_values(value: Column, count: int) -> RunningAggregate:
    """Collect a non-null value into an array over up to ``count`` rows, ending at the current."""

    def combine(current: Column, carried: Column) -> Column:
        merged = F.concat(carried, current)
        return F.coalesce(
            F.slice(merged, -F.least(F.size(merged), F.lit(count)), count), current
        )

    return RunningAggregate(
        within=lambda rows: F.collect_list(value).over(rows.rowsBetween(1 - count, 0)),
        carry=lambda state, carry_window: F.flatten(
            F.collect_list(state).over(carry_window.rowsBetween(-count, -1))
        ),
        combine=combine,
    )


def run_number(value: Column) -> RunningAggregate:
    """Assign a 1-based number to each run of consecutive equal values, which must be non-null."""

    def within(rows: WindowSpec) -> Column:
        starts_run = ~value.eqNullSafe(F.lag(value).over(rows))
        return F.struct(
            F.count_if(starts_run).over(_cumulative_frame(rows, 0)).alias("runs"),
            F.first(value).over(_cumulative_frame(rows, 0)).alias("first"),
            value.alias("last"),
        )

    def carry(state: Column, carry_window: WindowSpec) -> Column:
        continues_run = state["first"] == F.lag(state["last"]).over(carry_window)
        earlier_runs = F.sum(state["runs"]).over(_cumulative_frame(carry_window, -1))
        return earlier_runs - F.count_if(continues_run).over(
            _cumulative_frame(carry_window, 0)
        )

    return RunningAggregate(
        within, carry, lambda state, carried: state["runs"] + F.zeroifnull(carried)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    num_partitions: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` per group. ``order`` must uniquely order each group's rows.

    ``num_partitions`` sets the number of slices and sort tasks. By default Spark chooses.
    """
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    states = {name: agg.within(slice_window) for name, agg in aggregates.items()}
    range_cols = [*keys, *order]
    partitioned = (
        rows.repartitionByRange(num_partitions, *range_cols)
        if num_partitions
        else rows.repartitionByRange(*range_cols)
    )
    partitioned = partitioned.withColumn(_SLICE, F.spark_partition_id())
    if num_partitions:
        partitioned = partitioned.repartition(num_partitions, *keys, _SLICE)
    # Range bounds are sampled, so checkpoint to keep them consistent across both reads below.
    sliced = checkpoint(
        partitioned.withColumns(
            {**states, _IS_SLICE_END: F.lead(_SLICE).over(slice_window).isNull()}
        )
    )

    carry_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carried_states = sliced.filter(_IS_SLICE_END).select(
        *keys,
        _SLICE,
        F.row_number().over(carry_window).alias("place"),
        *[
            agg.carry(F.col(name), carry_window).alias(f"_{name}")
            for name, agg in aggregates.items()
        ],
    )
    # Only a slice's first group can start earlier, so at most one row per partition is broadcast.
    carry_lookup = F.broadcast(carried_states.filter(F.col("place") > 1).drop("place"))
    return join_null_safe(sliced, carry_lookup, [*keys, _SLICE], "left").select(
        *rows.columns,
        *[
            agg.combine(F.col(name), F.col(f"_{name}")).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def with_preceding_row_count(
    rows: DataFrame,
    keys: Sequence[str],
    sort_col: str,
    name: str,
    *,
    descending: bool = False,
) -> DataFrame:
    """Add a ``name`` column counting the group's rows that sort strictly earlier by ``sort_col``.

    Equivalent to SQL's ``rank() - 1``. Ties are pre-aggregated, so frequent values cause no skew.
    ``rows`` is read more than once, but is not shuffled or sorted if it has few distinct values.
    """
    value_counts = rows.groupBy(*keys, sort_col).count()
    order = F.desc(sort_col) if descending else F.asc(sort_col)
    cumulative = with_running_aggregates(
        value_counts, keys, [order], so_far=running_sum(F.col("count"))
    )
    ranks = cumulative.select(
        *keys, sort_col, (F.col("so_far") - F.col("count")).alias(name)
    )
    return join_null_safe(
        rows, broadcast_if_small(ranks, ranks.count()), [*keys, sort_col]
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
