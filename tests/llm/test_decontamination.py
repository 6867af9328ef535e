"""Test winnowing against a brute-force comparison of all n-grams. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fundwright.llm import decontamination, queries
from fundwright.llm.decontamination import (
    _winnow_fingerprints,
    _with_words,
    find_contamination,
    count_item_exposure,
    remove_contamination,
)
from fundwright.operators.joins import lookup
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    physical_plan,
    reference_tokenize,
    generate_text,
    records,
    table,
)


def items(spark, rows):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)


def brute_force(docs, benchmark, min_words=10):
    """Yield (doc_id, word count, matched word positions, matching item ids) for each document."""
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = reference_tokenize(text)
        for start in range(max(len(words) - min_words, 0) + 1 if words else 0):
            items_by_ngram[tuple(words[start : start + min_words])].add(item_id)
    lengths = {len(ngram) for ngram in items_by_ngram}
    for doc_id, text in docs:
        words = reference_tokenize(text)
        positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in items_by_ngram:
                    positions.update(range(start, start + length))
                    item_ids |= items_by_ngram[ngram]
        yield doc_id, len(words), tuple(sorted(positions)), tuple(
            sorted(item_ids - {None})
        )


def found(spark, docs, benchmark, **options):
    result = records(
        find_contamination(documents(spark, docs), items(spark, benchmark), **options)
    )
    for row in result:
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in zip(row["spans"], row["spans"][1:])
        )
        positions = tuple(
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        )
        yield row["doc_id"], row["n_words"], positions, tuple(row["item_ids"])


@pytest.mark.parametrize("gram_words", [1, 6, 10])
def test_two_word_vocabulary_matches_brute_force(spark, any_size, gram_words):
    rng = random.Random(gram_words)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(150)]
    benchmark = [
        (n, " ".join(rng.choices("ab", k=rng.randint(8, 16)))) for n in range(12)
    ]
    expected = Counter(brute_force(docs, benchmark))
    assert 20 < sum(bool(positions) for _, _, positions, _ in expected) < 140
    assert Counter(found(spark, docs, benchmark, gram_words=gram_words)) == expected


def test_detects_ten_word_overlap_but_not_nine_at_every_offset(spark):
    words = [f"w{n}" for n in range(40)]
    docs = [
        (100 * n + start, f"x {'-'.join(words[start : start + n]).upper()}, y")
        for n in (9, 10)
        for start in range(41 - n)
    ]
    for doc_id, _, positions, item_ids in found(spark, docs, [(7, " ".join(words))]):
        assert (positions, item_ids) == (
            (tuple(range(1, 11)), (7,)) if doc_id >= 1000 else ((), ())
        )


def test_edge_case_documents_and_items_match_brute_force(spark, any_size):
    docs = [
        *edge_case_texts(),
        (1, "École one"),
        (2, "école ONE two"),
        (3, "a b c d e f g"),
    ]
    benchmark = [
        (1, None),
        (2, " ?! "),
        (3, "One, two!"),
        (3, "One, two!"),
        (4, "école"),
        (None, "a b c d e f g"),
    ]
    benchmark += [
        (5, generate_text(2, 40)),
        (5, generate_text(4, 40)),
        (6, generate_text(1, 30_000)[5000:9000]),
        (7, "x" * 3000),
    ]
    assert Counter(found(spark, docs, benchmark)) == Counter(
        brute_force(docs, benchmark)
    )


def test_detects_overlap_at_end_of_long_document(spark):
    passage = " ".join(f"q{n}" for n in range(12))
    ((_, n_words, positions, _),) = found(
        spark, [(1, f"{generate_text(5, 400_000)} {passage}")], [(1, passage)]
    )
    assert (n_words, positions) == (400_012, tuple(range(400_000, 400_012)))


@pytest.mark.parametrize("shared_words", [9, 30])
def test_common_phrase_does_not_cause_join_explosion(
    spark, any_size, monkeypatch, shared_words
):
    phrase = " ".join(f"w{n}" for n in range(shared_words))
    count = 200
    docs, benchmark = (
        [(n, f"{side}{n} {phrase} {n}{side}") for n in range(count)] for side in "di"
    )
    joined_dfs = []

    def lookup_spy(*args, **kwargs):
        joined_dfs.append(lookup(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    assert Counter(found(spark, docs, benchmark)) == Counter(
        brute_force(docs, benchmark)
    )
    assert max(df.count() for df in joined_dfs) <= 5 * shared_words * count


def mask_words(text: str | None, positions: tuple[int, ...]) -> str | None:
    """Replace each run of consecutive words at `positions` with a single placeholder."""
    words = list(re.finditer(r"(?:[0-9A-Za-z]|[^\x00-\x7F])+", text or ""))
    for pos in reversed(positions):
        start, replacement = (
            (words[pos - 1].end(), "")
            if pos - 1 in positions
            else (words[pos].start(), "[removed]")
        )
        text = text[:start] + replacement + text[words[pos].end() :]
    return text


def test_removes_only_contaminated_spans(spark, any_size):
    texts = [
        *edge_case_texts(),
        (1, "(ONE,\ttwo) 🙂 One two! one-two x one_two"),
        *[(2, "one two?")] * 9,
        *[(3, "Clean")] * 9,
    ]
    benchmark = [
        (3, "One, two!"),
        (5, generate_text(2, 40)),
        (6, generate_text(1, 30_000)[5000:9000]),
        (7, None),
    ]
    docs_df = documents(spark, texts)
    benchmark_df = items(spark, benchmark)
    cleaned_df = remove_contamination(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns and "Python" not in physical_plan(
        cleaned_df
    )

    matches = (positions for _, _, positions, _ in brute_force(texts, benchmark))
    expected = Counter(
        (doc_id, mask_words(text, positions), "x`y")
        for (doc_id, text), positions in zip(texts, matches)
    )
    assert (1, "([removed]) 🙂 [removed] x [removed]", "x`y") in expected
    assert (
        Counter((row["doc_id"], row["text"], row["x`y"]) for row in records(cleaned_df))
        == expected
    )
    assert (
        find_contamination(cleaned_df, benchmark_df).filter("size(spans) > 0").isEmpty()
    )


def test_exposure_counts_matching_documents_per_item(spark):
    docs = documents(
        spark, [(1, "a b, a b"), (1, "a b, a b"), (None, "c d a b"), (4, None)]
    )
    benchmark = items(
        spark, [(1, "a b"), (1, "a b"), (2, "c d"), (3, "e f"), (None, "a b")]
    )
    exposure = count_item_exposure(find_contamination(docs, benchmark), benchmark)
    assert sorted(map(tuple, exposure.collect())) == [(1, 3), (2, 1), (3, 0)]


def test_empty_tables(spark):
    assert remove_contamination(
        documents(spark, []), items(spark, [(1, "a b")])
    ).isEmpty()
    assert (
        remove_contamination(documents(spark, [(1, "a b")]), items(spark, [])).first()[
            "text"
        ]
        == "a b"
    )
    assert list(found(spark, [], [(1, "a b")])) == []
    assert list(found(spark, [(1, "a b")], [])) == [(1, 2, (), ())]


def test_winnowing_selects_about_two_fingerprints_per_window(spark):
    words = _with_words(documents(spark, [(1, generate_text(6, 6000))]), "doc_id")
    assert _winnow_fingerprints(words, {6: 5}).count() == pytest.approx(
        6000 * 2 / (5 + 1), rel=0.05
    )


def test_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs = (
        queries.read_table(spark, input_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (
            doc_id,
            n,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n, positions, ids in brute_force(
            docs, queries.read_table(spark, input_dir, "benchmark").collect()
        )
    }
    assert any(row[-1] for row in expected)
    assert sorted(
        map(tuple, queries.summarize_contamination(spark, input_dir).collect())
    ) == sorted(expected)
