from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundwright.llm import language_id, queries
from fundwright.llm.language_id import (
    Features,
    filter_by_language_confidence,
    train_language_model,
    with_language,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    physical_plan,
    generate_text,
    records,
)

LABELLED_DOCS = [
    (n, generate_text(n, 80, lang), lang)
    for n, lang in enumerate(["en", "de", "es", "en"] * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [*LABELLED_DOCS, *edge_case_texts()]),
        features=Features(bits=22),
    )


def ngrams(text: str) -> list[str]:
    padded = f"  {' '.join(re.findall(r'[^\W\d_]+', text.lower()))}   "
    return [
        padded[start : start + length]
        for start in range(len(padded) - 2)
        for length in (1, 2, 3)
    ]


def reference_naive_bayes(text: str) -> tuple[str, float]:
    counts = {lang: Counter() for *_, lang in LABELLED_DOCS}
    for _, training_text, lang in LABELLED_DOCS:
        counts[lang].update(ngrams(training_text))
    vocabulary = set().union(*counts.values())
    scores = {}
    for lang, lang_counts in counts.items():
        total = lang_counts.total() + 0.1 * len(vocabulary)
        log_likelihood = sum(
            math.log((lang_counts[gram] + 0.1) / total)
            for gram in ngrams(text)
            if gram in vocabulary
        )
        scores[lang] = math.exp(log_likelihood / 3) * sum(
            row[2] == lang for row in LABELLED_DOCS
        )
    return max(scores, key=scores.get), max(scores.values()) / sum(scores.values())


def test_scores_match_reference_naive_bayes(model):
    texts = ["e", "ER, 12 as!", "Ö on", "n", "st  ge\nbo"]
    for text, prediction in zip(
        texts, model.classify(pa.array(texts, pa.binary())).to_pylist()
    ):
        lang, score = reference_naive_bayes(text)
        assert (prediction["lang_pred"], prediction["score"]) == (
            lang,
            pytest.approx(score, abs=1e-3),
        )


def test_predictions_are_independent_of_batching_and_chunking(model, monkeypatch):
    texts = pa.array(
        ["e", "", "as er", "42", generate_text(1, 3, "de") + " zzz", "n"], pa.binary()
    )
    baseline = model.classify(texts).to_pylist()
    monkeypatch.setattr(language_id, "_SLICE_BYTES", 1)
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", 4)
    assert model.classify(texts).to_pylist() == [pytest.approx(row) for row in baseline]


def test_classifies_edge_case_rows_and_long_texts_without_truncation(spark, model):
    rows = [
        *edge_case_texts(),
        (1, f"{generate_text(1, 2000)} {generate_text(2, 90_000, 'de')}"),
        (2, "12 + 3 🙂 \u0301"),
    ]
    predictions = records(with_language(documents(spark, rows), model))
    assert [(row["doc_id"], row["text"], row["found"]) for row in predictions] == [
        (*row, "found") for row in rows
    ]
    assert [row["doc_id"] for row in predictions if row["lang_pred"] == "und"] == [
        -5,
        1001,
        1002,
        None,
        2,
    ]
    assert all(
        0 <= row["score"] <= 1 and (row["score"] == 0) == (row["lang_pred"] == "und")
        for row in predictions
    )
    assert predictions[-2]["lang_pred"] == "de"


def test_filter_relabels_confident_rows_and_drops_others_in_one_pass(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_text(99, 9, "es"), "en"),
            (2, "東京の天気は晴れです"),
            (3, None, "en"),
            (4, "1 2 3"),
        ],
    )
    filtered_df = filter_by_language_confidence(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert filtered_df.select("doc_id", "lang").collect() == [(1, "es")]


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert with_language(documents(spark, [(1, "words")]), empty_model).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]
    assert with_language(documents(spark, []), empty_model).collect() == []


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(documents(spark, LABELLED_DOCS), max_languages=2)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    relabelled_docs = [
        doc | {"lang": f"leaked-{doc['lang']}"} if doc["doc_id"] in held_out else doc
        for doc in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(relabelled_docs), tmp_path / "documents.parquet"
    )
    predictions = queries.predict_languages(spark, str(tmp_path)).collect()
    assert (
        len(predictions) == len(docs)
        and {row.doc_id for row in predictions if row.held_out} == held_out.keys()
    )
    assert not any(row.lang_pred.startswith("leaked") for row in predictions)
    assert sum(
        held_out.get(row.doc_id) == row.lang_pred for row in predictions
    ) >= 0.99 * len(held_out)
