"""Joins between a large, possibly skewed fact table and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from fundwright.functions.sql import exprs
from fundwright.runtime import (
    MeasuredFrame,
    broadcast_bytes,
    checkpoint_with_stats,
    parallelism,
)

SALT = "_salt"

# Keep salt groups much smaller than a task's share of rows, so two hashing to the same task adds little skew.
_SALT_GROUPS_PER_TASK = 8
# A task that both joins its rows and sorts them for a window buffers them twice.
_COLOCATED_ROWS_PER_TASK = 600_000
# Maximum number of 64-bit words (one per row) in the prefilter bitset, regardless of the number of hashes.
_BITSET_WORDS = 1 << 22


def lookup(
    facts: DataFrame,
    table: MeasuredFrame,
    keys: Sequence[str],
    *,
    spread_by: str | None,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `facts` to `table`, using a broadcast or salting to avoid skew.

    `table` is broadcast if its measured size is within the threshold. Otherwise `facts` is counted by
    join key. Each skewed key is salted with a hash of `spread_by`, an expression that varies within a
    key, and only the lookup rows for those keys are replicated. The salt is deterministic, so task
    retries produce the same partitioning. Pass `spread_by=None` to skip the count if no key can be skewed.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, got {how!r}")
    keys = list(keys)
    if table.bytes <= broadcast_bytes(facts.sparkSession):
        return facts.join(broadcast(table.frame), keys, how)
    if spread_by is None:
        return facts.join(table.frame.hint("merge"), keys, how)
    salted_facts, replicated_table = _add_salt(
        facts, table, keys, spread_by, _key_counts(facts, keys)
    )
    return salted_facts.join(replicated_table, [*keys, SALT], how).drop(SALT)


def colocated_lookup(
    facts: DataFrame,
    table: MeasuredFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    sized_like: DataFrame,
) -> DataFrame:
    """Run an inner `lookup` that keeps the `SALT` column, so a downstream window can reuse its shuffle.

    Rows with equal `keys` and `spread_by` get the same salt; the window should partition by all three. Skewed
    keys are detected in `sized_like`, a DataFrame that is cheaper to scan than `facts` but similarly distributed.
    """
    spark, keys = facts.sparkSession, list(keys)
    if table.bytes <= broadcast_bytes(spark):
        return facts.join(broadcast(table.frame), keys).withColumn(SALT, lit(0))
    key_counts = _key_counts(sized_like, keys)
    salted_facts, replicated_table = _add_salt(
        facts, table, keys, spread_by, key_counts
    )
    num_partitions = max(
        parallelism(spark), key_counts.figures["total"] // _COLOCATED_ROWS_PER_TASK
    )
    return salted_facts.repartition(num_partitions, *keys, SALT).join(
        replicated_table, [*keys, SALT]
    )


def _add_salt(
    facts: DataFrame,
    table: MeasuredFrame,
    keys: list[str],
    spread_by: str,
    key_counts: MeasuredFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return `facts` with a `SALT` column, and `table` with each row replicated for every salt of its key."""
    num_salt_groups = _SALT_GROUPS_PER_TASK * parallelism(facts.sparkSession)
    skewed_keys = broadcast(_find_skewed_keys(key_counts, keys, num_salt_groups))
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salted_facts = facts.join(skewed_keys, keys, "left").withColumn(
        SALT,
        expr(
            f"pmod(xxhash64({spread_by}), IF({has_null_key}, {num_salt_groups}, coalesce(_ways, 1)))"
        ),
    )
    replicated_table = table.frame.join(skewed_keys, keys, "left").withColumn(
        SALT, expr("explode(sequence(0L, coalesce(_ways, 1) - 1))")
    )
    return salted_facts.drop("_ways"), replicated_table.drop("_ways").hint("merge")


def prefilter_by_hash(
    facts: DataFrame, hashes: MeasuredFrame, column: str
) -> DataFrame:
    """Prefilter `facts` without shuffling it, keeping every row whose BIGINT hash `column` is in `hashes`.

    If `hashes` is too large to broadcast, it is reduced to a fixed-size bitset, similar to a Bloom filter.
    This allows false positives, so callers must follow up with an exact filter or join.
    """
    if hashes.bytes <= broadcast_bytes(facts.sparkSession):
        return facts.join(broadcast(hashes.frame), column, "left_semi")
    word_index = f"pmod(shiftright({column}, 6), {_BITSET_WORDS})"
    bit_mask = f"shiftleft(1L, int({column} & 63))"
    bitset = hashes.frame.groupBy(*exprs(f"{word_index} AS _word")).agg(
        *exprs(f"bit_or({bit_mask}) AS _bits")
    )
    return facts.join(
        broadcast(bitset),
        expr(f"{word_index} = _word AND _bits & {bit_mask} <> 0"),
        "left_semi",
    )


def _key_counts(facts: DataFrame, keys: list[str]) -> MeasuredFrame:
    return checkpoint_with_stats(
        facts.groupBy(*keys).agg(*exprs("count(*) AS _count")),
        "coalesce(sum(_count), 0) AS total",
    )


def _find_skewed_keys(
    key_counts: MeasuredFrame, keys: list[str], num_salt_groups: int
) -> DataFrame:
    """Return the keys with over 1/`num_salt_groups` of the rows, and the number of salts (`_ways`) for each.

    The result always has fewer than `num_salt_groups` rows.
    """
    group_size = key_counts.figures["total"] // num_salt_groups + 1
    return key_counts.frame.filter(f"_count > {group_size}").selectExpr(
        *keys, f"ceil(_count / {group_size}) AS _ways"
    )
