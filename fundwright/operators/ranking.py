"""Global ranks and running totals that avoid sorting a large table in a single partition.

Callers pass `rows`, a measured upper bound on the number of rows sorted together. Up to
`rows_per_task`, a plain window function is used. Above that, the table is range-partitioned on the
sort key; each partition is ranked independently and offset by the total of the preceding partitions.
If `rows` is not given, the table is always range-partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from fundwright.functions.sql import exprs
from fundwright.operators.joins import lookup
from fundwright.runtime import (
    checkpoint,
    checkpoint_with_stats,
    parallelism,
    rows_per_task,
)


def top_rows(
    df: DataFrame, count: int, output_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Return the first `count` rows by `order_by`, with a 1-based row number in the INT column `output_col`."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def with_preceding_total(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    *,
    rows: int | None = None,
    weight: str = "1",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of `weight` by `order_by`, per `within` group, excluding the current row.

    `order_by` must break all ties, and the `within` columns must not be null.
    """
    spark = df.sparkSession
    if rows is not None and rows <= rows_per_task(spark):
        return df.withColumn(output_col, _preceding_sum(weight, within, order_by))

    # Range boundaries are sampled, so checkpoint to give both sides of the join the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(parallelism(spark), *within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_cols = ["_range", *within]
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(*exprs(f"sum({weight}) AS _total"))
        .select(
            *partition_cols,
            _preceding_sum("_total", within, [asc("_range")]).alias("_offset"),
        )
    )
    return (
        partitioned_df.join(offsets_df, partition_cols)
        .withColumn(
            output_col,
            col("_offset") + _preceding_sum(weight, partition_cols, order_by),
        )
        .select(*df.columns, output_col)
    )


def _preceding_sum(
    weight: str, within: Sequence[str], order_by: Sequence[Column]
) -> Column:
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(expr(f"sum({weight})").over(preceding_window), lit(0))


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    *,
    rows: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number by `order_by`, per `within` group, as the BIGINT column `output_col`."""
    return with_preceding_total(
        df, output_col, order_by, rows=rows, within=within
    ).withColumn(output_col, expr(f"{output_col} + 1"))


def with_rank_stats(
    df: DataFrame, metrics: Sequence[str], *, key: str, rows: int
) -> DataFrame:
    """Add a `<metric>_standing` struct per metric, with the counts needed to derive tie-aware ranks.

    Its fields count the non-null values `below` the row's value, those `tied` with it (including the
    row itself) and the `total`. The struct is null where the metric is null. `key` must be unique.
    """
    if rows <= rows_per_task(df.sparkSession):
        return df.selectExpr(
            "*", *(f"{_standing(metric)} AS {metric}_standing" for metric in metrics)
        )

    # Unpivot to rank all metrics together. Count ties first, so a frequent value collapses to one row.
    df = checkpoint(df)
    unpivoted_df = df.selectExpr(
        key, f"posexplode(array({', '.join(metrics)})) AS (metric, value)"
    ).dropna(subset="value")
    value_counts = checkpoint_with_stats(
        unpivoted_df.groupBy("metric", "value").agg(*exprs("count(*) AS tied")),
        *(
            f"coalesce(sum(IF(metric = {index}, tied, 0)), 0) AS {metric}"
            for index, metric in enumerate(metrics)
        ),
    )
    value_ranks_df = with_preceding_total(
        value_counts.frame,
        "below",
        [asc("value")],
        weight="tied",
        within=["metric"],
        rows=value_counts.rows,
    )

    def rank_stats_sql(index: int, metric: str) -> str:
        below, tied = (
            f"max({count_col}) FILTER (WHERE metric = {index})"
            for count_col in ("below", "tied")
        )
        fields = f"{below} AS below, {tied} AS tied, {value_counts.figures[metric]}L AS total"
        return f"IF({tied} IS NULL, NULL, struct({fields})) AS {metric}_standing"

    rank_stats_df = (
        lookup(
            unpivoted_df,
            checkpoint_with_stats(value_ranks_df),
            ["metric", "value"],
            spread_by=key,
        )
        .groupBy(key)
        .agg(
            *exprs(
                *(rank_stats_sql(index, metric) for index, metric in enumerate(metrics))
            )
        )
    )
    return df.join(rank_stats_df, key, "left").select(
        *df.columns, *rank_stats_df.columns[1:]
    )


def _standing(metric: str) -> str:
    order_clause = f"ORDER BY {metric} NULLS LAST"
    return f"""IF({metric} IS NULL, NULL, named_struct(
        'below', rank() OVER ({order_clause}) - 1L,
        'tied', count(*) OVER ({order_clause}) - rank() OVER ({order_clause}) + 1L,
        'total', count({metric}) OVER ({order_clause} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)))"""
