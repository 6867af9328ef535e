"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, xxhash64

from fundwright.functions.sql import text

# Name of the optional column that holds a report's main metric before rounding.
UNROUNDED = "unrounded"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Return exactly one row with the columns of all `summaries`, each of which must have at most one row."""
    unioned_df = union_by_name(summaries)
    return unioned_df.selectExpr(
        *(f"max({name}) AS {name}" for name in unioned_df.columns)
    )


def with_columns_evaluated_once(
    df: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines projected expressions into the filter, which would parse every value
    twice or more. Wrapping the expressions in a generator blocks that pushdown.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")


def with_reusable_shuffle(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` so that several branches of one plan can reuse the shuffle.

    Spark reuses an exchange only if its subplan is identical in every branch. Packing each row into an
    array blocks the predicate pushdown and column pruning that would make the subplans differ.
    """
    return (
        df.selectExpr(key, "array(struct(*)) AS packed")
        .repartition(xxhash64(key))
        .selectExpr("inline(packed)")
    )


def pin_partitions(df: DataFrame) -> DataFrame:
    """Plan `df` once, without persisting it, so that every action uses the same input partitions.

    Spark otherwise recomputes file splits for each action, based on the current cores and configuration.
    """
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        ),
        spark,
    )


def largest_group(df: DataFrame, key: str) -> int:
    """Return the maximum row count for any non-null value of `key`. Only that column is read."""
    key_counts = df.filter(f"{key} IS NOT NULL").groupBy(key).count()
    return max(
        (row["count"] for row in key_counts.orderBy(desc("count")).take(1)), default=0
    )


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence[str | int]], ddl: str
) -> DataFrame:
    """Build a job report, such as row counts per output, as a local relation that needs no Spark tasks."""
    if not rows:
        return spark.createDataFrame([], ddl)
    columns = [column.split() for column in ddl.split(",")]
    cast_exprs = ", ".join(
        f"CAST(col{i} AS {data_type}) AS {name}"
        for i, (name, data_type) in enumerate(columns, 1)
    )
    values = ", ".join(
        f"({', '.join(text(str(value)) for value in row)})" for row in rows
    )
    return spark.sql(f"SELECT {cast_exprs} FROM VALUES {values}")
