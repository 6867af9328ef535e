from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest

from fundwright.llm import queries
from fundwright.llm.mixing import MixConfig, allocate_leaf_budgets, mix_sources
from tests.helpers import frame
from tests.llm.corpus import documents, edge_case_texts, physical_plan, records


def collect_budgets(
    spark, sizes: dict[tuple, int], config: MixConfig, total: int
) -> dict[tuple, int]:
    rows = [(*leaf, tokens) for leaf, tokens in sizes.items()]
    leaves_df = frame(
        spark, "domain STRING, lang STRING, source STRING, tokens BIGINT", rows
    ).coalesce(1)
    return {
        row[:3]: row.budget
        for row in allocate_leaf_budgets(leaves_df, config, total).collect()
    }


def reference_allocation(
    capacities: dict[tuple, int],
    weights: dict[tuple, int],
    budget: Fraction,
    path: tuple = (),
) -> dict:
    """Split the budget by weight, redistributing any excess over capacity until it is spent or all children are full."""
    if len(path) == 3:
        return {path: budget}
    child_capacity = Counter()
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacity[leaf[: len(path) + 1]] += capacity
    allocated = dict.fromkeys(child_capacity, Fraction(0))
    while (remaining := budget - sum(allocated.values())) and (
        unsaturated := [
            child
            for child in child_capacity
            if allocated[child] < child_capacity[child]
        ]
    ):
        per_weight = remaining / sum(map(weights.get, unsaturated))
        for child in unsaturated:
            allocated[child] = min(
                Fraction(child_capacity[child]),
                allocated[child] + per_weight * weights[child],
            )
    return dict(
        item
        for child in child_capacity
        for item in reference_allocation(
            capacities, weights, allocated[child], child
        ).items()
    )


def test_shortfall_is_redistributed_to_siblings_first(spark):
    sizes = {
        ("web", "en", "small"): 10,
        ("web", "en", "large"): 5000,
        ("web", "de", "only"): 40,
        ("books", "en", "a"): 5000,
        ("books", "en", "b"): 5000,
        ("books", "en", "banned"): 5000,
    }
    weights = {
        ("web",): 3,
        ("books",): 2,
        ("*", "*", "a"): 9,
        ("books", "*", "a"): 3,
        ("*", "*", "banned"): 0,
    }
    assert collect_budgets(
        spark, sizes, MixConfig(weights=weights, max_epochs=2), 1000
    ) == {
        ("web", "en", "small"): 20,
        ("web", "en", "large"): 500,
        ("web", "de", "only"): 80,
        ("books", "en", "a"): 300,
        ("books", "en", "b"): 100,
    }


@pytest.mark.parametrize("total", [50_001, 400_003, 10**12])
def test_budgets_match_reference_allocation(spark, total):
    rng = random.Random(1)
    sizes = {
        leaf: rng.choice([3, 200, 4000, 30_000])
        for leaf in product("ABC", "xyz", "1234")
        if rng.random() < 0.7
    }
    weights = {leaf[:depth]: rng.randint(1, 9) for leaf in sizes for depth in (1, 2, 3)}
    capacities = {leaf: tokens * 5 // 2 for leaf, tokens in sizes.items()}
    actual = collect_budgets(
        spark, sizes, MixConfig(weights=weights, max_epochs=2.5), total
    )
    assert sum(actual.values()) == min(total, sum(capacities.values()))
    expected = reference_allocation(capacities, weights, Fraction(total))
    assert actual.keys() == expected.keys() and all(
        abs(actual[leaf] - expected[leaf]) < 3 for leaf in expected
    )


def test_each_leaf_samples_shortest_epoch_prefix_that_meets_budget(spark, any_size):
    sources = ["hot"] * 200 + ["rare"] * 12 + ["tiny"]
    docs = documents(
        spark,
        [(n, "x" * (1 + n % 19), "en", source) for n, source in enumerate(sources)],
    )
    config = MixConfig(max_epochs=4, total_tokens=616, seed=5)
    mixed_df = mix_sources(docs, config, tokens="length(text)")

    candidates_df = docs.selectExpr("*", "explode(sequence(0, 3)) AS epoch").selectExpr(
        "epoch",
        "xxhash64(5L, epoch, xxhash64(doc_id, text))",
        "doc_id",
        "source",
        "length(text)",
    )
    remaining = {"hot": 300, "rare": 300, "tiny": 16}
    expected = []
    for epoch, draw, doc_id, source, tokens in sorted(candidates_df.collect()):
        if remaining[source] > 0:
            remaining[source] -= tokens
            expected.append((epoch, draw, doc_id, source, tokens))
    assert (
        sorted(mixed_df.select("epoch", "draw", "doc_id", "source", "tokens").collect())
        == expected
    )
    assert {epoch for epoch, _, _, source, _ in expected if source == "rare"} == {
        0,
        1,
        2,
    }


def test_duplicate_rows_are_sampled_only_until_budget_is_met(spark, any_size):
    many_duplicates = [(1, "x" * 7, "en", "copies", n % 3) for n in range(5000)]
    few_duplicates = [(2, "y" * 100, "en", "few")] * 3
    mixed_df = mix_sources(
        documents(spark, many_duplicates + few_duplicates),
        MixConfig(total_tokens=1000),
        tokens="length(text)",
    )
    assert Counter(map(tuple, mixed_df.select("doc_id", "epoch").collect())) == {
        (1, 0): 72,
        (2, 0): 3,
        (2, 1): 2,
    }


def test_training_mix_query_matches_reference_sampling(spark, data_dir):
    config = queries.TRAINING_MIX
    docs = queries.read_table(spark, str(data_dir / "sf0.01"), "documents")
    domain_by_source = {
        source: domain
        for domain, sources in config.domains.items()
        for source in sources
    }
    candidates_df = docs.selectExpr("*", "explode(array(0, 1)) AS epoch").selectExpr(
        "epoch",
        "xxhash64(0L, epoch, xxhash64(doc_id, text))",
        "doc_id",
        "lang",
        "source",
        "text",
    )
    ordered_candidates, capacities = [], Counter()
    for epoch, _, doc_id, lang, source, text in sorted(candidates_df.collect()):
        leaf = domain_by_source[source], lang, source
        tokens = (3 * len(text) + 10) // 8 + len(text.encode()) - len(text) + 1
        ordered_candidates.append((leaf, tokens, epoch, doc_id))
        capacities[leaf] += tokens

    def get_weight(node: tuple) -> int:
        paths = (path for path in config.weights if len(path) == len(node))
        return next(
            (
                config.weights[path]
                for path in paths
                if all(a in ("*", b) for a, b in zip(path, node))
            ),
            1,
        )

    weights = {
        leaf[:depth]: get_weight(leaf[:depth])
        for leaf in capacities
        for depth in (1, 2, 3)
    }
    remaining = reference_allocation(
        capacities, weights, Fraction(capacities.total(), 2)
    )
    lower_bound = Counter()
    upper_bound = Counter()
    for leaf, tokens, *row in ordered_candidates:
        # Integer budgets are within three tokens of the exact fractional budgets.
        lower_bound[*row], upper_bound[*row] = int(remaining[leaf] >= 3), int(
            remaining[leaf] > -3
        )
        remaining[leaf] -= tokens
    actual = (
        queries.build_training_mix(spark, str(data_dir / "sf0.01"))
        .select("epoch", "doc_id")
        .collect()
    )
    assert (
        lower_bound <= Counter(map(tuple, actual)) <= upper_bound
        and upper_bound.total() - lower_bound.total() < 5
    )


def test_edge_case_rows_are_budgeted_normally(spark):
    docs = documents(spark, [*edge_case_texts(), (1, "a b", "en", "it's")])
    mixed_df = mix_sources(
        docs, MixConfig(domains={"quoted": ["it's"]}, max_epochs=2, total_tokens=10**9)
    )
    assert "Python" not in physical_plan(mixed_df)
    rows = records(mixed_df)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        [*edge_case_texts(), (1, "a b")] * 2
    )
    assert {(row["domain"], row["lang"], row["leaf"], row["a.b"]) for row in rows} == {
        ("other", None, "leaf", "a.b"),
        ("quoted", "en", "leaf", "a.b"),
    }
    assert {row["tokens"] for row in rows if row["text"] in (None, "", "a b")} == {1, 3}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), MixConfig()).isEmpty()


@pytest.mark.parametrize(
    "options",
    [
        {"weights": {("a",): -1}},
        {"weights": {"a": 1}},
        {"domains": {"a": ["x"], "b": ["x"]}},
    ],
)
def test_rejects_invalid_mix_config(options):
    with pytest.raises(ValueError):
        MixConfig(**options)
