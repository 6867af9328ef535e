"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and reads only `docs`, with columns `doc_id`, `text`, `lang`,
`source` and `n_chars`. All stages but the last preserve the input columns, including any extra ones.
Empty input produces empty output, and texts are never truncated. Texts are sent to Python workers in
small Arrow batches, and every stage leaves the session configuration unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from fundwright.llm import language_id, mixing, secret_scan, simhash
from fundwright.llm.batches import with_small_batches, small_batch_scope
from fundwright.llm.queries import TRAINING_MIX, pack_for_training, read_table
from fundwright.runtime import new_folder
from fundwright.sources.parquet_files import write_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows, set `lang` to its prediction and drop unidentified rows.

    Drops null and empty texts, texts without letters, and texts in a script absent from the labelled rows.
    Raises `ValueError` if non-empty input has no labels. Duplicate rows are all kept or all dropped.
    """
    with small_batch_scope(spark):
        model = language_id.train_language_model(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError(
            "No document has a lang to learn from, so all of them would be dropped"
        )
    return with_small_batches(language_id.filter_by_language_confidence(docs, model))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id in each near-duplicate cluster.

    Documents are linked when their SimHashes over three-word shingles are within Hamming distance 3.
    Exact duplicates form one cluster, as do all null, empty and blank texts. Null ids sort last.
    """
    with small_batch_scope(spark):
        return simhash.drop_near_duplicates(
            docs, simhash.SimHash(shingle_words=3, max_distance=3)
        )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute `n_chars`. No rows are dropped; null texts stay null."""
    return with_small_batches(
        secret_scan.redact_secrets(docs).withColumn(
            "n_chars", length("text").cast("bigint")
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the `TRAINING_MIX` weights. Copies keep their `doc_id`.

    Budgets use estimated token counts, so this stage needs only built-in Spark functions.
    A null language or source is budgeted as `unknown`, and a null text as one token.
    """
    mix_input_df = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("whole")
    )
    return mixing.mix_sources(mix_input_df, TRAINING_MIX).select("whole.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its ids, document segments, step and rank.

    Every input row is packed, and each duplicate gets its own `row_id`. A null text yields only the end token.
    """
    with small_batch_scope(spark):
        packed = pack_for_training(docs)
        return packed.scheduled(packed.sequences)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared folder."""
    output_dir = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    with small_batch_scope(spark):
        for name, stage in STAGES:
            docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
