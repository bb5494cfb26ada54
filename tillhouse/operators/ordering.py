"""Exact row numbers, ranks, running totals and ntiles over a table too large for one task.

An unpartitioned window sends every row to one task. These operators range-partition the data
instead, process each partition independently, and add offsets from the preceding partitions.
The tiebreaker is part of the range key, so a heavily skewed value is also split across partitions.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.session import checkpoint

_SORT_LAST_SENTINEL = 2**63 - 1


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``_slice``.

    The result is checkpointed because Spark resamples the range bounds on every evaluation.
    """
    return checkpoint(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def _partition_offsets(
    df: DataFrame, group_cols: Sequence[str], **amounts: Column
) -> DataFrame:
    """Sum ``amounts`` over the preceding partitions, for each partition and group.

    Groups are contiguous in the sort order, so only one can continue into a given partition.
    The result has at most one row per partition.
    """
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_totals = df.groupBy("_slice", *group_cols).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = partition_totals.select(
        "_slice",
        *group_cols,
        F.count("*").over(preceding).alias("_earlier_slices"),
        *[F.sum(name).over(preceding).alias(name) for name in amounts],
    )
    return F.broadcast(offsets.filter("_earlier_slices > 0").drop("_earlier_slices"))


def with_position(
    df: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number by ascending ``order`` in each ``within`` group."""
    partitioned = _range_partition(df, [*within, *order])
    local_window = Window.partitionBy("_slice", *within).orderBy(*order)
    numbered = partitioned.withColumn("position", F.row_number().over(local_window))
    offsets = _partition_offsets(partitioned, within, _rows=F.lit(1))
    joined = join_null_safe(numbered, offsets, ["_slice", *within], "left")
    position = F.col("position") + F.coalesce("_rows", F.lit(0))
    return joined.withColumn("position", position).drop("_slice", "_rows")


def rank_descending(
    df: DataFrame, value_col: str, tiebreak: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank each ``within`` group by descending ``value_col`` (nulls first), then ``tiebreak``.

    Adds ``position`` (the 1-based row number), ``rank`` (ties share a rank and leave a gap) and
    ``running_total`` (the sum of ``value_col`` up to and including the current row).
    """
    by_value = F.desc_nulls_first(value_col)
    partitioned = _range_partition(df, [*within, by_value, tiebreak])
    local_window = Window.partitionBy("_slice", *within)
    cumulative = local_window.orderBy(by_value, tiebreak).rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = partitioned.withColumns(
        {
            "position": F.row_number().over(cumulative),
            "rank": F.rank().over(local_window.orderBy(by_value)),
            "running_total": F.sum(value_col).over(cumulative),
        }
    )
    offsets = _partition_offsets(
        partitioned, within, _rows=F.lit(1), _total=F.col(value_col)
    )
    tie_offsets = _partition_offsets(
        partitioned, [*within, value_col], _tied_rows=F.lit(1)
    )
    joined = join_null_safe(ranked, offsets, ["_slice", *within], "left")
    joined = join_null_safe(joined, tie_offsets, ["_slice", *within, value_col], "left")
    return joined.selectExpr(
        *[f"`{name}`" for name in df.columns],
        "position + coalesce(_rows, 0) AS position",
        "rank + coalesce(_rows, 0) - coalesce(_tied_rows, 0) AS rank",
        "coalesce(running_total, 0) + coalesce(_total, 0) AS running_total",
    )


def tile_of_position(position: Column, row_count: int, tiles: int) -> Column:
    """Return the 1-based ntile of ``position`` among ``row_count`` rows, larger tiles first."""
    reached_flags = [
        (position >= start).cast("int") for start in _tile_starts(row_count, tiles)
    ]
    return sum(reached_flags, F.lit(1))


def _tile_starts(row_count: int, tiles: int) -> list[int]:
    """Return the start position of each non-empty tile after the first."""
    size, remainder = divmod(row_count, tiles)
    starts = [tile * size + min(tile, remainder) + 1 for tile in range(1, tiles)]
    return [start for start in starts if start <= row_count]


def with_tiles(
    df: DataFrame,
    measures: dict[str, Column],
    tiebreak: str,
    tiles: int,
    only_where: dict[str, Column] | None = None,
) -> DataFrame:
    """Add a column per measure, equivalent to ``ntile(tiles)`` over the whole table.

    Measures must be integers, such as days or cents. They are sorted ascending with nulls last,
    and ties are broken by the unique key ``tiebreak``. A measure in ``only_where`` ranks only the
    rows that meet its condition and is null for the rest. Only each tile's first row is
    collected, and all rows are scored against those boundaries without a join. ``df`` is read
    more than once, so it should be stored or checkpointed.
    """
    conditions = {name: (only_where or {}).get(name, F.lit(True)) for name in measures}
    values = {
        name: F.coalesce(measure.cast("long"), F.lit(_SORT_LAST_SENTINEL))
        for name, measure in measures.items()
    }
    entries = [
        F.struct(
            F.lit(index).alias("measure"),
            value.alias("value"),
            conditions[name].alias("applies"),
        )
        for index, (name, value) in enumerate(values.items())
    ]
    unpivoted = df.select(F.col(tiebreak).alias("key"), F.inline(F.array(*entries)))
    all_bounds = _find_tile_boundaries(
        unpivoted.filter("applies").drop("applies"), tiles
    )

    scores = {}
    for index, (name, value) in enumerate(values.items()):
        bounds = [row for row in all_bounds if row.measure == index]
        scores[name] = F.when(
            conditions[name],
            1 + _count_boundaries_reached(value, F.col(tiebreak), bounds),
        )
    return df.withColumns(scores)


def _count_boundaries_reached(value: Column, key: Column, bounds: list[Row]) -> Column:
    """Count the tile boundaries that sort at or before the current row."""
    if not bounds:
        return F.lit(0)
    literals = F.array(
        *[F.struct(F.lit(row.value).cast("long"), F.lit(row.key)) for row in bounds]
    )
    return F.size(F.filter(literals, lambda bound: bound <= F.struct(value, key)))


def _find_tile_boundaries(unpivoted: DataFrame, tiles: int) -> list[Row]:
    """Collect the starting row of each tile after the first, for every measure.

    Only partitions that contain a boundary are sorted.
    """
    order = ["value", "key"]
    partitioned = _range_partition(unpivoted, ["measure", *order])
    partition_sizes = defaultdict(dict)
    for measure, partition_id, size in sorted(
        partitioned.groupBy("measure", "_slice").count().collect()
    ):
        partition_sizes[measure][partition_id] = size

    partition_filters = ["false"]
    row_filters = ["false"]
    for measure, sizes in partition_sizes.items():
        for start in _tile_starts(sum(sizes.values()), tiles):
            partition_id, row_number = _locate_position(start, sizes)
            partition_filters.append(
                f"(measure = {measure} AND _slice = {partition_id})"
            )
            row_filters.append(f"({partition_filters[-1]} AND place = {row_number})")

    row_number = F.row_number().over(
        Window.partitionBy("measure", "_slice").orderBy(*order)
    )
    numbered = partitioned.filter(" OR ".join(partition_filters)).withColumn(
        "place", row_number
    )
    return numbered.filter(" OR ".join(row_filters)).collect()


def _locate_position(position: int, partition_sizes: dict[int, int]) -> tuple[int, int]:
    """Map a global position to its partition ID and row number within that partition."""
    for partition_id, size in partition_sizes.items():
        if position <= size:
            return partition_id, position
        position -= size
    raise ValueError("The position lies beyond the last slice.")
