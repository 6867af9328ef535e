from __future__ import annotations

from collections import Counter

import pytest

from fundwright.llm import packing, token_files
from fundwright.llm.repeats import index_duplicates
from fundwright.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import documents, physical_plan, generate_text, records

HOT_DOC = (7, generate_text(7, 30))
OTHER_DOCS = [(n, generate_text(n, 30)) for n in range(10, 40)]
ROWS = [*OTHER_DOCS, OTHER_DOCS[0], *[HOT_DOC] * 300]


def test_indexes_only_hot_duplicates_and_preserves_all_rows(spark, any_size):
    rows = [
        *ROWS,
        (7, "another text"),
        (8, "x" * 5000),
        *[(None, None), (None, "")] * 600,
    ]
    indexed = index_duplicates(documents(spark, rows), max_bytes=1000)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    hot_row_counts = {(7, HOT_DOC[1].encode()): 300, (None, b""): 1200}
    expected = [(*row, None) for row in encoded if row not in hot_row_counts]
    expected += [
        (*row, copy_index)
        for row, count in hot_row_counts.items()
        for copy_index in range(count)
    ]
    assert Counter(tuple(row.values()) for row in records(indexed.rows)) == Counter(
        expected
    )
    assert indexed.bytes == sum(len(text) + 1 for _, text in encoded)


@pytest.mark.parametrize("rows", [[], [*OTHER_DOCS, OTHER_DOCS[0]]])
def test_avoids_shuffle_without_hot_duplicates(spark, rows):
    indexed = index_duplicates(documents(spark, rows), max_bytes=1000)
    assert indexed.rows.count() == len(rows) and "Exchange" not in physical_plan(
        indexed.rows
    )


def test_packing_spreads_duplicates_across_pools_regardless_of_partitioning(spark):
    def collect_pieces(docs):
        packed = packing.pack_documents(
            docs,
            resolve_vocabulary_path("byte_bpe_50k.json"),
            end_id=0,
            pool_bytes=8000,
        )
        return records(packed.pieces().orderBy("sequence_id", "offset"))

    docs = documents(spark, ROWS)
    pieces = collect_pieces(docs)
    copies_per_pool = Counter(
        piece["row_id"] >> 32
        for piece in pieces
        if piece["doc_id"] == 7 and piece["start"] == 0
    )
    assert copies_per_pool.total() == 300 and max(copies_per_pool.values()) < 75
    assert collect_pieces(docs.repartition(5)) == pieces


def test_token_file_writer_spreads_duplicates_across_tasks_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "encoding_tasks", lambda *_: 4)
    layout = token_files.TokenFileLayout(sequence_length=64, file_tokens=8000)
    vocabulary_path = resolve_vocabulary_path("word_bpe_49k.json")
    manifest = token_files.write_token_files(
        documents(spark, ROWS), str(tmp_path), vocabulary_path, end_id=1, layout=layout
    )
    docs_per_task = Counter()
    for entry in records(manifest):
        docs_per_task[entry["file"].split("-")[1]] += entry["documents"]
    assert max(docs_per_task.values()) < 150
    stored_rows = records(
        token_files.read_documents(spark, str(tmp_path)).orderBy("start")
    )
    assert [row["doc_id"] for row in stored_rows] == sorted(
        doc_id for doc_id, _ in ROWS
    )
