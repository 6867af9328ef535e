"""Test importance resampling against a pure-Python reference, and its sort on edge-case keys. All texts are synthetic."""

from __future__ import annotations

import hashlib
import io
import math
import pickle
import zlib
from collections import Counter

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import monotonically_increasing_id

from fundwright.llm import queries
from fundwright.llm.importance import HashedNgrams, resample
from fundwright.llm.regular_sampling import (
    select_splitters,
    range_partition_id,
    with_rank,
)
from fundwright.runtime import checkpoint
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    reference_tokenize,
    generate_text,
)

COLUMNS = "doc_id", "n_features", "weight", "score", "rank"


def brute_force(docs, targets, percent, max_ngram, buckets=10_000, min_words=20):
    def hash_ngrams(text):
        words = reference_tokenize(text)
        ngrams = (
            words[start : start + n]
            for n in range(1, max_ngram + 1)
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + buckets
    target_total = target_counts.total() + buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows, candidates = [], []
    for doc_id, text in docs:
        features = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        rows.append(
            [
                doc_id,
                len(features),
                weight,
                weight
                + math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32))),
            ]
        )
        if len(reference_tokenize(text)) >= min_words:
            candidates.append(rows[-1])
    candidates.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(candidates[: len(candidates) * percent // 100], 1):
        row.append(rank)
    return Counter((*row, None)[:5] for row in rows)


def to_row_counter(df):
    return Counter(map(tuple, df.select(*COLUMNS).collect()))


@pytest.mark.parametrize(
    ("longest", "buckets", "percent"), [(1, 10_000, 100), (3, 97, 40)]
)
def test_edge_case_rows_match_brute_force(spark, any_size, longest, buckets, percent):
    docs = [
        *edge_case_texts(),
        *(
            (n, generate_text(n, 15 + n % 20, ("en", "de", "es")[n % 3]).title())
            for n in range(200)
        ),
    ]
    docs += [(5000, f"a {'Long' * 20} b {generate_text(9, 150_000)}")]
    targets = [None, "", *(generate_text(n, 50, "de") for n in range(900, 910))]
    features = HashedNgrams(longest, buckets)
    result = resample(
        documents(spark, docs),
        documents(spark, enumerate(targets)),
        percent=percent,
        features=features,
    )
    assert to_row_counter(result) == brute_force(
        docs, targets, percent, longest, buckets
    )


def test_sample_is_biased_towards_target_distribution(spark):
    docs = documents(
        spark,
        [(n, generate_text(n, 80, "de" if n % 10 == 0 else "en")) for n in range(1000)],
    )
    target = documents(
        spark, [(n, generate_text(n, 2000, "de")) for n in range(2000, 2030)]
    )
    sampled_ids = [
        row.doc_id
        for row in resample(docs, target, percent=5)
        .filter("rank IS NOT NULL")
        .collect()
    ]
    assert len(sampled_ids) == 50
    assert sum(doc_id % 10 == 0 for doc_id in sampled_ids) >= 15


def test_empty_tables(spark):
    docs = [(n, generate_text(n, 30)) for n in range(5)]
    empty_df = documents(spark, [])
    assert resample(empty_df, documents(spark, docs), percent=50).count() == 0
    assert to_row_counter(
        resample(documents(spark, docs), empty_df, percent=50)
    ) == brute_force(docs, [], 50, 2)


def test_ranks_are_exact_for_extreme_and_tied_keys(spark):
    keys = f"array(0L, 0L, 0L, -1L, 256L, {-(2**63) + 1}L - 1, {2**63 - 1}L)[int(id % 7)] AS key"
    ranked = with_rank(
        spark.range(0, 700, 1, 9).selectExpr(keys), "rank", ["key"], rows=700, parts=5
    )
    keys, ranks = zip(*ranked.orderBy("rank").collect())
    assert ranks == tuple(range(1, 701)) and list(keys) == sorted(keys)


@pytest.mark.parametrize("key", ["id", "0L", "IF(id % 3 = 0, 7, xxhash64(id))"])
def test_range_partitions_stay_below_twice_the_average_size(spark, key):
    df = (
        spark.range(0, 8000, 1, 8)
        .selectExpr(f"{key} AS key")
        .sortWithinPartitions("key")
    )
    sorted_runs = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
    sort_keys = ["key", "_row"]
    sizes = (
        sorted_runs.groupBy(
            range_partition_id(
                sort_keys, select_splitters(sorted_runs, sort_keys, 8000, 8)
            )
        )
        .count()
        .collect()
    )
    assert len(sizes) == 8 and max(size for _, size in sizes) < 2000


def test_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs = (
        queries.read_table(spark, input_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    targets = [
        row.text for row in queries.read_table(spark, input_dir, "benchmark").collect()
    ]
    result = queries.resample_toward_benchmark(spark, input_dir)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert to_row_counter(result) == brute_force(docs, targets, 10, 1)


def test_tasks_deserialize_on_executor_without_package_installed(spark, monkeypatch):
    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("fundwright")
            # Only a real worker can resolve a broadcast variable, so deserialize it as its integer id.
            return (
                int
                if module == "pyspark.core.broadcast"
                else super().find_class(module, name)
            )

    serialized_tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def dumps_spy(serializer, task):
        serialized_tasks.append(original_dumps(serializer, task))
        return serialized_tasks[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_spy)
    docs = documents(spark, [(1, generate_text(1, 30))])
    assert resample(docs, docs, percent=100).first()["rank"] == 1 and serialized_tasks
    for task in serialized_tasks:
        RestrictedUnpickler(io.BytesIO(task)).load()
