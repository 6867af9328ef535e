"""Pairwise portfolio overlap and clustering of similar schemes within a fund house.

The overlap of two schemes is the sum, over the stocks that both hold, of the smaller weight.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from fundwright.functions.sql import double, exprs
from fundwright.operators.components import connected_components
from fundwright.operators.joins import lookup
from fundwright.operators.portfolios import latest_weights
from fundwright.runtime import MeasuredFrame, checkpoint, checkpoint_with_stats

OVERLAP_THRESHOLD_PCT = 50.0

_HOUSE_STOCK_KEYS = ("fund_house", "stock_symbol")
_HOLDERS_PER_BLOCK = 256
_PAIRS_PER_TASK = 10_000_000
_MAX_TASKS = 100_000
_ROUNDING_TOLERANCE = 1e-6


def _latest_house_holdings(holdings: DataFrame, funds: DataFrame) -> DataFrame:
    fund_houses = funds.select("amfi_code", "fund_house").filter(
        "fund_house IS NOT NULL"
    )
    return (
        latest_weights(holdings, "stock_symbol", positive_only=True)
        .drop("holdings")
        .join(fund_houses, "amfi_code")
    )


def _holder_counts(holdings: DataFrame) -> MeasuredFrame:
    counts = holdings.groupBy(*_HOUSE_STOCK_KEYS).agg(*exprs("count(*) AS holders"))
    return checkpoint_with_stats(
        counts, "coalesce(sum(double(holders) * holders), 0) AS meetings"
    )


def _co_holdings(holdings: DataFrame) -> DataFrame:
    """Self-join holdings on fund house and stock, returning one row per scheme pair and shared stock.

    Holders of a widely held stock are hashed into blocks, and each pair of blocks gets its own join key.
    This limits the output per key to the block size squared, however large the fund house. The partition
    count is based on the estimated join output, which the input size predicts poorly.
    """
    holdings = checkpoint(holdings)
    holder_counts = _holder_counts(holdings)
    shared_holdings = lookup(
        holdings, holder_counts, _HOUSE_STOCK_KEYS, spread_by="amfi_code"
    ).filter("holders > 1")
    required_partitions = min(
        math.ceil(holder_counts.figures["meetings"] / _PAIRS_PER_TASK), _MAX_TASKS
    )
    num_partitions = max(
        required_partitions, holdings.sparkSession.sparkContext.defaultParallelism
    )
    join_keys = [*_HOUSE_STOCK_KEYS, "block_a", "block_b"]
    num_blocks = f"ceil(holders / {_HOLDERS_PER_BLOCK})"

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return shared_holdings.selectExpr(
            *_HOUSE_STOCK_KEYS,
            f"amfi_code AS code_{side}",
            f"weight AS weight_{side}",
            f"pmod(xxhash64(amfi_code), {num_blocks}) AS block_{side}",
            f"explode(sequence(0L, {num_blocks} - 1)) AS block_{other_side}",
        ).repartition(num_partitions, *join_keys)

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), join_keys)
        .filter("code_a < code_b")
    )


def portfolio_overlap(holdings: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the overlap of every pair of schemes in the same fund house that share at least one stock."""
    return (
        _co_holdings(_latest_house_holdings(holdings, funds))
        .groupBy("code_a", "code_b", "fund_house")
        .agg(
            *exprs(
                "count(*) AS shared_stocks",
                "sum(least(weight_a, weight_b)) AS overlap_pct",
            )
        )
    )


def _candidate_pairs(portfolios: DataFrame, threshold: float) -> DataFrame:
    """Use prefix filtering to find a superset of the pairs (`a`, `b`) that overlap by at least `threshold`.

    With each portfolio's stocks ordered from rarest to most common, a qualifying pair must share a
    stock at which the remaining weight of both is still at least `threshold`. The most widely held
    stocks sort last, so they fall outside the prefix and generate no candidates.
    """
    holdings = portfolios.selectExpr("amfi_code", "fund_house", "inline(stocks)")
    remaining_weight = "sum(weight) OVER (PARTITION BY amfi_code ORDER BY holders DESC, stock_symbol DESC)"
    prefixes = (
        lookup(
            holdings, _holder_counts(holdings), _HOUSE_STOCK_KEYS, spread_by="amfi_code"
        )
        .selectExpr("*", f"{remaining_weight} AS to_come")
        .filter(f"to_come >= {double(threshold - _ROUNDING_TOLERANCE)}")
    )
    return (
        _co_holdings(prefixes.select(*holdings.columns))
        .selectExpr("code_a AS a", "code_b AS b")
        .distinct()
    )


def _overlap_edges(portfolios: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs that overlap by at least `threshold`, with each portfolio's scheme count."""
    details = checkpoint_with_stats(
        portfolios.selectExpr(
            "amfi_code", "map_from_entries(stocks) AS weights", "copies"
        )
    )

    def join_details(pairs: DataFrame, side: str, other_side: str) -> DataFrame:
        joined = lookup(
            pairs.selectExpr("*", f"{side} AS amfi_code"),
            details,
            ["amfi_code"],
            spread_by=other_side,
        )
        return joined.drop("amfi_code").withColumnsRenamed(
            {"weights": f"weights_{side}", "copies": f"copies_{side}"}
        )

    min_weights = "map_zip_with(weights_a, weights_b, (stock, x, y) -> least(coalesce(x, 0), coalesce(y, 0)))"
    overlap = (
        f"aggregate(map_values({min_weights}), 0D, (total, weight) -> total + weight)"
    )
    pairs = join_details(
        join_details(_candidate_pairs(portfolios, threshold), "a", "b"), "b", "a"
    )
    return pairs.filter(f"round({overlap}, 6) >= {double(threshold)}").select(
        "a", "b", "copies_a", "copies_b"
    )


def overlap_groups(
    holdings: DataFrame, funds: DataFrame, threshold: float = OVERLAP_THRESHOLD_PCT
) -> DataFrame:
    """Group each fund house's schemes into connected components of overlaps of at least `threshold` percent.

    Identical portfolios are deduplicated under their lowest scheme code, so duplicates generate no
    extra pairs. A portfolio whose total weight is below the threshold has no edges.
    """
    schemes = checkpoint(
        _latest_house_holdings(holdings, funds)
        .groupBy("amfi_code", "fund_house")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(stock_symbol, weight))) AS stocks",
                "sum(weight) AS disclosed",
            )
        )
        .filter(f"round(disclosed, 6) >= {double(threshold)}")
        .selectExpr(
            "amfi_code",
            "fund_house",
            "stocks",
            "sha2(to_json(struct(fund_house, stocks)), 256) AS portfolio",
        )
    )
    portfolios = checkpoint(
        schemes.groupBy("portfolio", "fund_house", "stocks").agg(
            *exprs("min(amfi_code) AS amfi_code", "count(*) AS copies")
        )
    )
    edges = checkpoint_with_stats(_overlap_edges(portfolios, threshold))
    neighbour_counts = (
        edges.frame.selectExpr("stack(2, a, copies_b, b, copies_a) AS (node, linked)")
        .groupBy("node")
        .agg(*exprs("sum(linked) AS neighbours"))
    )
    components = connected_components(
        portfolios.selectExpr("amfi_code AS node", "portfolio", "copies"), edges
    )
    groups = components.groupBy("component").agg(
        *exprs("min(node) AS group_id", "sum(copies) AS group_size")
    )
    portfolio_groups = lookup(
        components, checkpoint_with_stats(groups), ["component"], spread_by="node"
    ).join(neighbour_counts, "node", "left")
    scheme_groups = lookup(
        schemes.select("amfi_code", "portfolio"),
        checkpoint_with_stats(portfolio_groups),
        ["portfolio"],
        spread_by="amfi_code",
    )
    return funds.join(scheme_groups, "amfi_code", "left").selectExpr(
        "amfi_code",
        "fund_house",
        "coalesce(group_id, amfi_code) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(copies - 1, 0) + coalesce(neighbours, 0) AS link_count",
    )
