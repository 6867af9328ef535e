from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fundwright.llm import queries
from fundwright.llm.token_files import (
    TokenFileLayout,
    TokenSequences,
    read_documents,
    write_token_files,
)
from fundwright.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import documents, edge_case_texts, generate_text, records

ROWS = [
    (n * 37 % 200, generate_text(n, n % 50)) for n in range(200)
] + edge_case_texts()
LAYOUT = TokenFileLayout(
    sequence_length=32, batch_sequences=5, file_tokens=900, pad_id=9
)


def encode_token_bytes(texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("word_bpe_49k.json"))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def write(docs, folder: Path, end_id: int = 1):
    return write_token_files(
        docs,
        str(folder),
        resolve_vocabulary_path("word_bpe_49k.json"),
        end_id=end_id,
        layout=LAYOUT,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("tokens") / "with space"
    write(documents(spark, ROWS), folder)
    # Simulate a partial file left behind by a failed task attempt.
    (folder / "tokens-0000000-00000-lost.arrow").write_bytes(b"ARROW1")
    return folder


@pytest.fixture(scope="module")
def stored(spark, folder) -> list[dict]:
    return sorted(
        records(read_documents(spark, str(folder))), key=lambda row: row["start"]
    )


def test_round_trip_returns_all_rows_in_id_order_with_contiguous_offsets(stored):
    doc_ids, texts = zip(*ROWS)
    assert Counter((row["doc_id"], row["input_ids"]) for row in stored) == Counter(
        zip(doc_ids, encode_token_bytes(texts))
    )
    assert [row["doc_id"] for row in stored] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row["start"] for row in stored] == [
        0,
        *accumulate(len(row["input_ids"]) // 4 for row in stored[:-1]),
    ]


def test_sequences_have_fixed_length_and_masks_select_the_token_stream(folder, stored):
    sequences = list(TokenSequences(str(folder)))
    assert {(len(ids), len(mask), ids.type) for ids, mask in sequences} == {
        (32, 32, pa.uint16())
    }
    ids, mask = (np.concatenate(column) for column in zip(*sequences))
    assert ids[mask].astype("<u4").tobytes() == b"".join(
        row["input_ids"] for row in stored
    )
    assert set(ids[~mask]) == {9}


def test_random_access_is_zero_copy(folder):
    sequences = TokenSequences(str(folder))
    first_read = sequences[len(sequences) - 3]
    second_read = sequences[-3]
    assert [array.buffers()[1].address for array in first_read] == [
        array.buffers()[1].address for array in second_read
    ]
    assert not first_read[0].to_numpy(zero_copy_only=True).flags.writeable
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_token_file_is_readable_as_arrow_ipc_stream(folder):
    content = (
        folder / pq.read_table(folder / "manifest")["file"][0].as_py()
    ).read_bytes()
    stream = content[content.index(b"\xff\xff\xff\xff") :]
    assert pa.ipc.open_stream(stream).read_all() == pa.ipc.open_file(content).read_all()


def test_existing_files_are_not_overwritten(spark, folder):
    with pytest.raises(FileExistsError):
        write(documents(spark, []), folder)


def test_large_token_ids_are_stored_as_uint32(spark, tmp_path):
    write(documents(spark, [(1, None)]), tmp_path, end_id=70_000)
    assert TokenSequences(str(tmp_path))[0][0][0] == pa.scalar(70_000, pa.uint32())


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write(documents(spark, []), tmp_path)
    assert read_documents(spark, str(tmp_path)).isEmpty() and not TokenSequences(
        str(tmp_path)
    )


def test_index_query_lists_every_document(spark, data_dir):
    docs = (
        pq.read_table(data_dir / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    encoded_docs = encode_token_bytes(docs["text"])
    lengths = [len(token_bytes) // 4 for token_bytes in encoded_docs]
    expected = list(
        zip(
            docs["doc_id"],
            [0, *accumulate(lengths)],
            lengths,
            map(zlib.crc32, encoded_docs),
        )
    )
    assert (
        sorted(
            queries.build_token_file_index(spark, str(data_dir / "sf0.001")).collect()
        )
        == expected
    )
