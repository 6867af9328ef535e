from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fundwright.llm.batches import SMALL_BATCH_CONF
from fundwright.llm.columns import estimate_tokens
from fundwright.llm.tokenizing import resolve_vocabulary_path
from fundwright.runtime import session_setting
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    physical_plan,
    generate_text,
    records,
)

LANGS = ["en", "de", "es"]
CLEAN_DOCS = [
    (
        n,
        generate_text(50 + n, 150, LANGS[n % 3]),
        LANGS[n % 3],
        "src0" if n < 45 else "src10",
    )
    for n in range(60)
]
# The password is a fake test value.
DOC_WITH_SECRET = (
    60,
    f"{generate_text(7, 80)} password = hunter2hunter2 {generate_text(8, 80)}",
    None,
    "src17",
)
DUPLICATE_DOCS = [
    (100 + n, CLEAN_DOCS[n % 2][1].replace(" ", "  "), *CLEAN_DOCS[n % 2][2:])
    for n in range(20)
]
ROWS = [
    *CLEAN_DOCS,
    DOC_WITH_SECRET,
    *DUPLICATE_DOCS,
    (200, "1234 5678", "en", "src0"),
    *edge_case_texts(),
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Run the pipeline and return the rows written by each stage, keyed by stage name."""
    folder = tmp_path_factory.mktemp("corpus")
    stage_dfs = {}
    documents(spark, ROWS).write.parquet(str(folder / "documents.parquet"))
    write_table = corpus_pipeline.write_table

    def write_and_capture(df, folder, name):
        return stage_dfs.setdefault(name, write_table(df, folder, name))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "write_table", write_and_capture)
        assert corpus_pipeline.run(spark, str(folder)) is stage_dfs["packing"]
    return {name: records(df) for name, df in stage_dfs.items()}


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_stages_before_packing_preserve_columns(spark, outputs):
    assert [list(rows[0]) for rows in outputs.values()][:-1] == [
        documents(spark, []).columns
    ] * 4


def test_drops_unidentified_and_duplicate_documents_and_keeps_clean_ones(outputs):
    clean_ids = [*range(61), 1003, 1006, 1006, None]
    identified_ids = ids(outputs["language_id"])
    assert identified_ids >= Counter(
        [*clean_ids, 1006, *range(100, 120)]
    ) and not identified_ids.keys() & {-5, 200, 1001, 1002}
    assert identified_ids - ids(outputs["simhash_near_dedup"]) == Counter(
        [1006, *range(100, 120)]
    )


def test_secret_scan_redacts_only_the_secret(outputs):
    before, after = (
        {row["text"] for row in outputs[name]}
        for name in ("simhash_near_dedup", "secret_scan")
    )
    assert (before - after, after - before) == (
        {DOC_WITH_SECRET[1]},
        {DOC_WITH_SECRET[1].replace("hunter2hunter2", "[REDACTED]")},
    )
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["secret_scan"])


def test_mixing_upsamples_rare_sources_and_packing_preserves_all_tokens(outputs):
    assert ids(outputs["source_mixing"])[60] == 2
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    expected_token_counts = Counter(
        token_id
        for row in outputs["source_mixing"]
        for token_id in [*tokenizer.encode(row["text"]).ids, 0]
    )
    assert (
        Counter(
            np.frombuffer(
                b"".join(row["input_ids"] for row in outputs["packing"]), "<u4"
            ).tolist()
        )
        == expected_token_counts
    )
    first_pieces = [
        piece
        for row in outputs["packing"]
        for piece in row["pieces"]
        if piece["start"] == 0
    ]
    assert ids(first_pieces) == ids(outputs["source_mixing"])


def test_pipeline_handles_empty_input_and_preserves_session_batch_size(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    batch_size_key, _ = SMALL_BATCH_CONF
    with session_setting(spark, batch_size_key, "9m"):
        assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
        assert spark.conf.get(batch_size_key) == "9m"


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_standalone_stage_leaves_session_state_unchanged(spark, name):
    batch_size_key, small_batch_size = SMALL_BATCH_CONF
    with session_setting(spark, batch_size_key, "9m"), session_setting(
        spark, "spark.sql.shuffle.partitions", "3"
    ):
        original_conf = spark.conf.getAll
        result_df = dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, CLEAN_DOCS), ""
        )
        assert spark.conf.getAll == original_conf and records(result_df)
        assert result_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
        if "Arrow" in physical_plan(result_df):
            assert result_df.sparkSession.conf.get(batch_size_key) == small_batch_size
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'handed*'").isEmpty()


def test_unlabelled_corpus_raises_instead_of_dropping_all_rows(spark):
    with pytest.raises(ValueError, match="lang to learn from"):
        corpus_pipeline.identify_languages(
            spark, documents(spark, edge_case_texts()), ""
        )


def test_downstream_stages_handle_edge_case_rows_in_isolation(spark):
    docs = documents(spark, edge_case_texts())
    input_counts = Counter(edge_case_texts())

    def count_output_texts(stage) -> Counter:
        result_df = stage(spark, docs, "")
        assert result_df.columns == docs.columns
        return Counter((row["doc_id"], row["text"]) for row in records(result_df))

    blank_rows = {(1001, ""), (1002, " \t\n "), (None, None)}
    assert count_output_texts(corpus_pipeline.drop_near_duplicates) == Counter(
        input_counts.keys() - blank_rows
    )
    assert (
        count_output_texts(corpus_pipeline.redact_secrets)
        == count_output_texts(corpus_pipeline.mix_sources)
        == input_counts
    )
    packed_rows = records(corpus_pipeline.pack_sequences(spark, docs, ""))
    assert ids(
        [piece for row in packed_rows for piece in row["pieces"] if piece["start"] == 0]
    ) == ids(records(docs))


def test_mixing_avoids_python_udfs_and_token_estimate_has_no_language_bias(
    spark, data_dir
):
    docs = spark.read.parquet(str(data_dir / "sf0.01/documents.parquet"))
    assert "Python" not in physical_plan(corpus_pipeline.mix_sources(spark, docs, ""))
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    actual = Counter()
    estimated = Counter()
    for lang, text, estimate in docs.selectExpr(
        "lang", "text", estimate_tokens("text")
    ).collect():
        actual[lang] += len(tokenizer.encode(text).ids)
        estimated[lang] += estimate
    ratios = [actual[lang] / estimated[lang] for lang in actual]
    assert max(ratios) < 1.1 * min(ratios) and actual.total() == pytest.approx(
        estimated.total(), rel=0.1
    )
