"""Predefined corpus queries that take `(spark, source_dir)` and use the production settings.

A source directory contains the Parquet tables `documents`, `embeddings`, `benchmark` and `conversations`.
Queries over operators with large outputs return checksums instead, so that two runs are easy to compare.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from fundwright.functions.sql import string_literals
from fundwright.llm import (
    embedding_dedup,
    language_id,
    licenses,
    mixing,
    packing,
    secret_scan,
    simhash,
    token_files,
)
from fundwright.llm.conversation_repair import repair_conversations, summarize_repairs
from fundwright.llm.decontamination import find_contamination
from fundwright.llm.digests import hash_lines
from fundwright.llm.importance import HashedNgrams, resample
from fundwright.llm.tokenizing import ID_TYPE, resolve_vocabulary_path
from fundwright.runtime import new_folder

TRAINING_MIX = mixing.MixConfig(
    domains={
        "web": [f"src{n}" for n in range(0, 10)],
        "books": [f"src{n}" for n in range(10, 16)],
        "academic": [f"src{n}" for n in range(16, 20)],
    },
    weights={
        ("web",): 5,
        ("books",): 3,
        ("academic",): 2,
        (mixing.WILDCARD, "en"): 3,
        ("web", mixing.WILDCARD, "src0"): 3,
    },
    max_epochs=2,
)

EMBEDDING_GROUPS_SQL = Path(__file__).with_name("embedding_groups.sql").read_text()

_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def pack_for_training(docs: DataFrame) -> packing.PackingResult:
    """Pack `docs` into sequences of 256, 512 and 1024 byte-level BPE tokens, ending each document with id 0."""
    return packing.pack_documents(
        docs,
        resolve_vocabulary_path("byte_bpe_50k.json"),
        end_id=0,
        tiers=(256, 512, 1024),
    )


def list_packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    packed = pack_for_training(read_table(spark, source_dir, "documents"))
    pieces = packed.pieces().withColumn("ids_crc32", crc32("input_ids"))
    position_cols = "sequence_id", "offset", "context", "row_id", "step", "rank"
    return pieces.join(packed.schedule.frame, "sequence_id").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *position_cols
    )


def build_token_file_index(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as Arrow token files, then read them back and return each document's offset and checksum."""
    folder = output_dir or new_folder(spark, "token-files")
    docs = read_table(spark, source_dir, "documents")
    token_files.write_token_files(
        docs, folder, resolve_vocabulary_path("word_bpe_49k.json"), end_id=1
    )
    return token_files.read_documents(spark, folder).selectExpr(
        "doc_id",
        "start",
        f"length(input_ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(input_ids) AS ids_crc32",
    )


def summarize_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the fixed-pattern matches, and all spans."""

    def count_expr(kind: str) -> str:
        return (
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pattern_spans = f"filter(secrets, span -> span.kind IN ({string_literals(secret_scan.PATTERN_KINDS)}))"
    return secret_scan.with_secrets(
        read_table(spark, source_dir, "documents")
    ).selectExpr(
        "doc_id",
        *map(count_expr, secret_scan.PATTERN_KINDS),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        count_expr("novel"),
    )


def build_training_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the documents selected by `TRAINING_MIX`, with one row per epoch in which each is read."""
    return mixing.mix_sources(read_table(spark, source_dir, "documents"), TRAINING_MIX)


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's group and near-duplicate count within its label, at cosine similarity >= 0.93."""
    return embedding_dedup.embedding_groups(read_table(spark, source_dir, "embeddings"))


def find_license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, source_dir, "documents"))


def compute_simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its connected component at Hamming distance <= 3."""
    return simhash.find_simhash_groups(
        read_table(spark, source_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents, chosen by id hash, are `held_out` from training."""
    docs = read_table(spark, source_dir, "documents")
    model = language_id.train_language_model(
        docs.filter(f"doc_id IS NOT NULL AND NOT {_IS_HELD_OUT}")
    )
    return language_id.with_language(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score", "coverage"
    )


def audit_repairs(turns: DataFrame) -> DataFrame:
    """Repair the conversations in `turns` and return each one's errors, edits and a digest of its `role:text` lines."""
    repairs = repair_conversations(turns)
    lines_expr = "transform(filter(edits, made -> made.edit <> 'D'), made -> concat(made.role, ':', made.text))"
    digests = hash_lines(
        repairs.selectExpr("conv_id AS key", "part", "whole", f"{lines_expr} AS lines")
    )
    audited = summarize_repairs(repairs).join(digests, expr("conv_id <=> key"))
    return audited.drop("key").withColumnRenamed("sha256", "repaired_sha256")


def resample_toward_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document by unigram similarity to the benchmark, and assign a `rank` to the sampled 10%."""
    docs, target = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    resampled = resample(docs, target, percent=10, features=HashedNgrams(longest=1))
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def summarize_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and compute a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )
