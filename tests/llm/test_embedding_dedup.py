from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundwright.llm import queries
from fundwright.llm.embedding_dedup import CollisionIndex, embedding_groups
from tests.llm.corpus import table
from tests.llm.graphs import min_reachable_ids

FIELDS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embedding_rows() -> list[tuple]:
    """Build (vec_id, embedding, label) test rows.

    Includes unrelated vectors, pairs just above and below the similarity threshold, a transitive
    chain, a dense cluster and exact duplicates, some under a different label.
    """
    rng = np.random.default_rng(0)
    base = normalize(rng.standard_normal((120, 24)))
    chain = [base[40]]
    for _ in range(12):
        chain.append(vectors_at_cosine(chain[-1], 0.95, rng))
    cluster = vectors_at_cosine(np.tile(base[41], (90, 1)), 0.97, rng)
    above_threshold = vectors_at_cosine(base[:20], 0.931, rng)
    below_threshold = vectors_at_cosine(base[20:40], 0.929, rng)
    rows = [
        (vector, 0)
        for vector in (
            *base,
            *7 * above_threshold,
            *below_threshold,
            *chain,
            *cluster,
            *[base[0]] * 30,
        )
    ]
    rows += [(vector, 1) for vector in (*base[:5], *above_threshold[:3])]
    return [
        (int(n), vector.tolist(), label)
        for n, (vector, label) in zip(rng.permutation(len(rows)), rows)
    ]


def brute_force(rows: list[tuple]) -> Counter:
    ids, vectors, labels = zip(*rows)
    vectors = normalize(np.array(vectors, np.float32).astype(np.float64))
    adjacency = (vectors @ vectors.T >= 0.93) & np.equal.outer(labels, labels)
    group_ids = min_reachable_ids(adjacency, ids)
    return Counter(
        (vec_id, degree - 1, group_id, vec_id == group_id)
        for vec_id, degree, group_id in zip(ids, adjacency.sum(1), group_ids)
    )


def test_query_matches_brute_force_and_reference_sql(spark, tmp_path):
    embeddings = pa.Table.from_pylist(
        [dict(zip(FIELDS, row)) for row in make_embedding_rows()], pa.schema(FIELDS)
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    actual = Counter(
        map(tuple, queries.embedding_groups(spark, str(tmp_path)).collect())
    )
    assert actual == brute_force(make_embedding_rows())
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet'"
        )
        assert actual == Counter(
            connection.execute(queries.EMBEDDING_GROUPS_SQL).fetchall()
        )


@pytest.mark.parametrize(
    "settings", [{}, {"recall": 1}, {"planes": 3, "recall": 0.9999}], ids=str
)
def test_partitioned_labels_count_each_edge_once(spark, settings):
    result = embedding_groups(
        table(spark, FIELDS, make_embedding_rows()),
        CollisionIndex(tile_size=40, **settings),
    )
    assert Counter(map(tuple, result.collect())) == brute_force(make_embedding_rows())


def test_index_meets_target_recall_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    index = CollisionIndex()
    left = normalize(rng.standard_normal((2000, 64)))
    right = vectors_at_cosine(left, 0.93, rng)
    left_idx, right_idx = map(np.concatenate, zip(*index.candidates(left, right)))
    assert (left_idx == right_idx).sum() >= 0.999 * len(left) and (
        left_idx != right_idx
    ).sum() < 1e-4 * len(left) ** 2
    for planes in (1, 6, 14):
        partitioned_index = CollisionIndex(planes=planes)
        assert (partitioned_index.cells(left) == partitioned_index.cells(right)).any(
            axis=1
        ).mean() > 0.98


@pytest.mark.parametrize(
    ("projections", "recall"), [(48, 0.99), (255, 0.5), (9, 0.5), (1, 0.99), (5, 1)]
)
def test_candidates_are_pairs_that_reach_min_collisions(projections, recall):
    rng = np.random.default_rng(2)
    index = CollisionIndex(projections=projections, recall=recall)
    query_vectors = normalize(rng.standard_normal((70, 4)))
    indexed_vectors = normalize(rng.standard_normal((600, 4)))
    projection_matrix = np.random.default_rng([0, 0]).standard_normal((projections, 4))
    collisions = (
        np.abs((query_vectors[:, None] - indexed_vectors) @ projection_matrix.T)
        <= 1.6 * math.sqrt(0.14)
    ).sum(axis=2)
    actual = sorted(
        pair
        for left, right in index.candidates(query_vectors, indexed_vectors)
        for pair in zip(left, right)
    )
    assert actual == list(zip(*np.nonzero(collisions >= index.min_collisions)))


def test_finds_all_edges_when_label_spans_multiple_tiles(spark):
    rng = np.random.default_rng(3)
    left = normalize(rng.standard_normal((4097, 64)))
    vectors = [*left, *vectors_at_cosine(left[:-1], 0.931, rng)]
    result = embedding_groups(
        table(
            spark, FIELDS, [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
        )
    )
    assert dict(result.groupBy("n_links").count().collect()) == {1: 8192, 0: 1}


def test_centred_hyperplanes_separate_vectors_with_nonzero_mean():
    rng = np.random.default_rng(4)
    left = normalize(rng.standard_normal((2000, 64)) + 1)
    right = vectors_at_cosine(left, 0.93, rng)
    uncentred = CollisionIndex(planes=4)
    centred = CollisionIndex(planes=4, centre=tuple(left.mean(axis=0)))
    assert (centred.cells(left) == centred.cells(right)).any(axis=1).mean() > 0.99
    false_collision_rates = [
        (index.cells(left) == index.cells(left[::-1])).mean()
        for index in (uncentred, centred)
    ]
    assert false_collision_rates[1] < 0.07 < 0.15 < false_collision_rates[0]


def test_edge_case_rows(spark, any_size):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(100 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (200, [1.0, 0.0], None),
        (201, [1.0, 0.0], None),
        (202, [1.0, 0.0, 0.0], 0),
        (5, [0.0, 1.0], 0),
    ]
    group = [
        (5, [1.0, 0.0], 0),
        (5, [1.0, 0.0], 0),
        (3, [1.0, -0.0], 0),
        (None, [3e38, 1.0], 0),
        (9, [1e-40, 0.0], 0),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons] + [
        (vec_id, 4, 3, vec_id == 3) for vec_id, *_ in group
    ]
    assert Counter(
        map(tuple, embedding_groups(table(spark, FIELDS, singletons + group)).collect())
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(table(spark, FIELDS, [])).isEmpty()
