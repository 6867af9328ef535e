"""Weighted data mixing over a hierarchy of domains, languages and sources.

A token budget is allocated top-down in proportion to the weights of each node's children. If a child
cannot fill its share within the epoch limit, the shortfall is redistributed to its siblings, and only
moves to the parent's siblings once all children are at capacity. Each leaf is then sampled epoch by
epoch, in a new seeded order each time, until its budget is met. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, expr, lit

from fundwright.functions.sql import double, exprs, text, translate
from fundwright.llm.columns import TEXT, estimate_tokens, unpack_struct
from fundwright.operators.joins import lookup
from fundwright.operators.ranking import with_preceding_total
from fundwright.runtime import checkpoint_with_stats, parallelism, rows_per_task, staged

LEVELS = ("domain", "lang", "source")
WILDCARD = "*"
UNKNOWN = "unknown"
OTHER_DOMAIN = "other"

_OUTPUT_COLUMNS = ("domain", "tokens", "epoch", "draw")
_SAMPLE_ORDER_KEY = "struct(draw, tokens)"


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and token budget for a data mix.

    `domains` maps each domain to its sources; unlisted sources go to the domain `other`. `weights` maps
    paths such as `("web",)`, `("*", "en")` or `("web", "*", "forums")` to a node's weight relative to
    its siblings. The path with the fewest wildcards takes precedence, unmatched nodes use
    `default_weight`, and a weight of 0 excludes the node. No leaf is sampled for more than `max_epochs`
    epochs. `total_tokens` defaults to the size of the corpus.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    max_epochs: float = 4.0
    total_tokens: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        numeric_values = (
            *self.weights.values(),
            self.default_weight,
            self.max_epochs,
            self.total_tokens or 0,
        )
        if not all(0 <= value < math.inf for value in numeric_values):
            raise ValueError(
                "Weights, epochs and tokens must be finite and not negative"
            )
        if not all(
            isinstance(path, tuple) and 1 <= len(path) <= len(LEVELS)
            for path in self.weights
        ):
            raise ValueError(f"A weight's path is a tuple that starts like {LEVELS}")
        sources = [
            source
            for domain_sources in self.domains.values()
            for source in domain_sources
        ]
        if len(sources) > len(set(sources)):
            raise ValueError("A source can be in one domain only")

    def leaf(self) -> str:
        """Return a SQL expression for a document's leaf key: a struct of its domain, language and source."""
        lang, source = (
            f"coalesce(string({column}), {text(UNKNOWN)})" for column in LEVELS[1:]
        )
        domain = translate(
            source,
            {name: domain for domain, names in self.domains.items() for name in names},
        )
        return f"struct(coalesce({domain}, {text(OTHER_DOMAIN)}) AS domain, {lang} AS lang, {source} AS source)"

    def weight(self, depth: int) -> str:
        """Return a SQL expression for the weight of a node identified by the first `depth` level columns."""
        branches = []
        for path in sorted(
            (path for path in self.weights if len(path) == depth),
            key=lambda path: path.count(WILDCARD),
        ):
            conditions = (
                f"{level} = {text(name)}"
                for level, name in zip(LEVELS, path)
                if name != WILDCARD
            )
            branches.append(
                f"IF({' AND '.join(['true', *conditions])}, {double(self.weights[path])}, NULL)"
            )
        return f"coalesce({', '.join([*branches, double(self.default_weight)])})"


def mix_sources(
    docs: DataFrame, config: MixConfig, *, tokens: str | None = None
) -> DataFrame:
    """Sample `docs` (`doc_id`, `text`, `lang`, `source`) according to `config`, emitting a row once per epoch.

    Adds `domain`, `tokens`, `epoch` (zero-based) and `draw`, the row's seeded sort key within its epoch.
    Existing columns with these names are replaced and all others pass through. `tokens` is a SQL
    expression for a document's token count; it defaults to an estimate from the text plus an end token.

    Documents are never truncated: the one that reaches a leaf's budget is included in full. Rows with
    the same id and text have the same `draw`, and only as many are sampled as the budget needs. A leaf
    therefore exceeds its budget by less than one document, however long that is. A null language or
    source maps to the node `unknown`, a null text is treated as empty, and a null or negative token
    count as 0. Empty input produces empty output.

    Only token counts and hashes are sorted, using range partitioning, so a dominant source does not
    become a hot key. The texts are then filtered in place by each leaf's cutoff.
    """
    token_count_expr = tokens or f"{estimate_tokens(TEXT)} + 1"
    keyed_docs = docs.selectExpr(
        "struct(*) AS row",
        f"{config.leaf()} AS leaf",
        f"greatest(bigint({token_count_expr}), 0L) AS tokens",
        "xxhash64(doc_id, text) AS identity",
    )
    with staged(keyed_docs.drop("row"), "sum(tokens) AS tokens") as doc_sizes:
        total_tokens = (
            (doc_sizes.figures["tokens"] or 0)
            if config.total_tokens is None
            else config.total_tokens
        )
        leaves = checkpoint_with_stats(
            doc_sizes.frame.select("leaf.*", "tokens")
            .groupBy(*LEVELS)
            .agg(*exprs("sum(tokens) AS tokens"))
        )
        budgets = checkpoint_with_stats(
            allocate_leaf_budgets(leaves.compact(), config, total_tokens).selectExpr(
                f"struct({', '.join(LEVELS)}) AS leaf",
                "int(budget div tokens) AS epoch",
                "budget % tokens AS rest",
            )
        )
        last_epoch_rows = lookup(
            doc_sizes.frame, budgets, ["leaf"], spread_by="identity"
        )
        cutoffs = checkpoint_with_stats(
            budgets.frame.join(
                _find_sampling_cutoffs(last_epoch_rows, config.seed), "leaf", "left"
            ).selectExpr("leaf", "epoch AS last_epoch", "last_draw", "quota"),
            "count(quota) AS ties",
        )
    candidates = (
        lookup(keyed_docs, cutoffs, ["leaf"], spread_by="identity")
        .withColumn("epoch", expr("explode(sequence(0, last_epoch))"))
        .withColumn("draw", expr(_sampling_hash(config.seed)))
    )
    selected_cols = "row", "leaf", *_OUTPUT_COLUMNS[1:]
    within_cutoff = f"epoch < last_epoch OR {_SAMPLE_ORDER_KEY} < last_draw OR {_SAMPLE_ORDER_KEY} = last_draw AND quota IS NULL"
    sampled = candidates.filter(within_cutoff).select(*selected_cols)
    if cutoffs.figures["ties"]:
        tied_rows = candidates.filter(
            f"epoch = last_epoch AND {_SAMPLE_ORDER_KEY} = last_draw AND quota IS NOT NULL"
        )
        sampled = sampled.unionByName(
            _limit_ties_to_quota(tied_rows).select(*selected_cols)
        )
    return sampled.select(
        *unpack_struct("row", docs.columns, without=_OUTPUT_COLUMNS),
        "leaf.domain",
        *_OUTPUT_COLUMNS[1:],
    )


def allocate_leaf_budgets(
    leaves: DataFrame, config: MixConfig, total_tokens: int
) -> DataFrame:
    """Allocate `total_tokens` across `leaves` (`domain`, `lang`, `source`, `tokens`), adding a `budget` column.

    Budgets are integers that sum to `total_tokens`, or to the capacity allowed by `max_epochs` if that
    is smaller. Empty and zero-weight leaves are excluded.
    """
    nodes_by_level = []
    nodes = leaves.withColumn(
        "capacity", expr(f"floor(tokens * {double(config.max_epochs)})")
    )
    for depth in range(len(LEVELS), 0, -1):
        nodes = nodes.withColumn("weight", expr(config.weight(depth))).filter(
            "weight > 0 AND capacity > 0"
        )
        nodes_by_level.insert(0, nodes)
        nodes = nodes.groupBy(*LEVELS[: depth - 1]).agg(
            *exprs("sum(capacity) AS capacity")
        )

    allocated = _allocate_sibling_budgets(
        nodes_by_level[0].withColumn("pot", lit(total_tokens).cast("bigint")), 0
    )
    for depth in range(1, len(LEVELS)):
        parent_budgets = allocated.selectExpr(*LEVELS[:depth], "budget AS pot")
        allocated = _allocate_sibling_budgets(
            nodes_by_level[depth].join(parent_budgets, list(LEVELS[:depth])), depth
        )
    return allocated.select(*LEVELS, "tokens", "budget")


def _allocate_sibling_budgets(nodes: DataFrame, depth: int) -> DataFrame:
    """Split each parent's budget (`pot`) by weighted water-filling, in the order its children reach capacity."""
    sibling_window = f"PARTITION BY {', '.join(['pot', *LEVELS[:depth]])} ORDER BY capacity / weight, {LEVELS[depth]}"

    def window_sum(
        value: str, start: str = "UNBOUNDED PRECEDING", end: str = "UNBOUNDED FOLLOWING"
    ) -> str:
        return f"coalesce(sum({value}) OVER ({sibling_window} ROWS BETWEEN {start} AND {end}), 0)"

    def cumulative_allocation(end: str) -> str:
        # Round the running total rather than each share to keep the sum exact.
        uncapped_weight = "IF(exhausted, 0, weight)"
        fraction = (
            f"{window_sum(uncapped_weight, end=end)} / {window_sum(uncapped_weight)}"
        )
        return f"bigint(rint((pot - {window_sum('IF(exhausted, capacity, 0)')}) * ({fraction})))"

    fair_share = f"(pot - {window_sum('capacity', end='1 PRECEDING')}) * (weight / {window_sum('weight', start='CURRENT ROW')})"
    rounded_share = f"least(capacity, {cumulative_allocation('CURRENT ROW')} - {cumulative_allocation('1 PRECEDING')})"
    return nodes.withColumn("exhausted", expr(f"capacity <= {fair_share}")).withColumn(
        "budget", expr(f"IF(exhausted, capacity, {rounded_share})")
    )


def _sampling_hash(seed: int) -> str:
    return f"xxhash64({seed}L, epoch, identity)"


def _find_sampling_cutoffs(df: DataFrame, seed: int) -> DataFrame:
    """Return the sort key of the last sampled document for each leaf whose budget ends mid-epoch.

    If more rows share that key than the budget needs, `quota` is the number to keep.
    """
    sort_key_counts = (
        df.filter("rest > 0")
        .groupBy("leaf", "rest", expr(_sampling_hash(seed)).alias("draw"), "tokens")
        .agg(*exprs("count(*) AS copies"))
    )
    copies_needed = "(rest - before + tokens - 1) div tokens"
    sort_order = [asc("draw"), asc("tokens")]
    return (
        with_preceding_total(
            sort_key_counts,
            "before",
            sort_order,
            weight="tokens * copies",
            within=["leaf"],
        )
        .filter("before < rest AND rest <= before + tokens * copies")
        .selectExpr(
            "leaf",
            f"{_SAMPLE_ORDER_KEY} AS last_draw",
            f"nullif({copies_needed}, copies) AS quota",
        )
    )


def _limit_ties_to_quota(tied_rows: DataFrame) -> DataFrame:
    """Keep the first `quota` tied rows per leaf, ordered by row hash. Exact duplicates are counted, not sorted."""
    distinct_rows = tied_rows.groupBy(
        "leaf", "quota", *_OUTPUT_COLUMNS[1:], expr("xxhash64(string(row)) AS variant")
    ).agg(*exprs("first(row) AS row", "count(*) AS copies"))
    ranked_rows = with_preceding_total(
        distinct_rows, "before", [asc("variant")], weight="copies", within=["leaf"]
    )
    return _replicate_rows(
        ranked_rows.filter("before < quota"), "variant", "least(copies, quota - before)"
    )


def _replicate_rows(df: DataFrame, key_col: str, count: str) -> DataFrame:
    """Replicate each row `count` times, spread across tasks. `count` must be positive; `key_col` identifies a row."""
    spark = df.sparkSession
    chunk_size = rows_per_task(spark)
    return (
        df.withColumn(
            "first", expr(f"explode(sequence(0L, {count} - 1, {chunk_size}))")
        )
        .repartition(parallelism(spark), key_col, "first")
        .selectExpr(
            *df.columns,
            f"explode(array_repeat(0, int(least({chunk_size}, {count} - first)))) AS copy",
        )
        .drop("copy")
    )
