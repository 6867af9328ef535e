"""Store token ids as Arrow files of fixed-length sequences, for zero-copy random access.

Each file is an Arrow IPC stream with the file format's footer, which indexes its record batches.
Files are uncompressed so that they can be memory-mapped. Each row is one sequence:

- `input_ids`: a fixed-size list of unsigned 16-bit ids, or 32-bit if the vocabulary requires it;
- `attention_mask`: a fixed-size list of booleans, false only for the padding at the end of a file;
- `documents`: the `doc_id`, `offset` and `n_tokens` of each document that starts in the sequence.

Documents can span sequences but never files. The Parquet table `manifest` in the same directory lists
the files in order, and only listed files are valid: every task attempt writes to unique file names,
so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, xxhash64
from tokenizers import Tokenizer

from fundwright.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    small_batch_scope,
)
from fundwright.llm.repeats import index_duplicates
from fundwright.llm.tokenizing import (
    ID_TYPE,
    encode_rows,
    encoding_tasks,
    broadcast_vocabulary,
    take_rows_by_tokens,
)
from fundwright.operators.ranking import with_preceding_total
from fundwright.runtime import checkpoint_with_stats, parallelism
from fundwright.sources.filesystem import FileSystem

_MANIFEST = "manifest"
_MAX_OPEN_FILES = 256


@dataclass(frozen=True)
class TokenFileLayout:
    """Tokens per sequence, sequences per record batch, and the token count at which a new file is started."""

    sequence_length: int = 2048
    batch_sequences: int = 512
    file_tokens: int = 1 << 24
    pad_id: int = 0

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.batch_sequences, self.file_tokens) < 1:
            raise ValueError(f"Sizes must be positive, got {self}")


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary_path: str,
    *,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`) and write the token ids to `folder` in ascending `doc_id` order.

    Returns the manifest: `file`, `documents`, `tokens`, `sequences`, `first_token`, `first_sequence`.
    `folder` must be accessible to PyArrow on every executor and must not already contain a manifest. Texts
    are shuffled once, range-partitioned by `doc_id`, and tokenized by the task that writes them. A partition
    boundary can fall within a skewed `doc_id` or between duplicates of one row.

    A null or empty text is encoded as just `end_id`; a long text spans as many sequences as needed. Rows
    that share a `doc_id` are all written, ordered by text hash, and rows with a null `doc_id` come last.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    storage = FileSystem(spark, folder)
    folder = storage.qualified(folder)
    if storage.exists(f"{folder}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token files")
    storage.make_folder(folder)
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)
    max_token_id = max(
        end_id,
        layout.pad_id,
        *Tokenizer.from_file(vocabulary_path).get_vocab().values(),
    )
    id_type = np.dtype("<u2") if max_token_id < 1 << 16 else ID_TYPE

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_rows = encode_rows(batches, vocabulary, end_id, "doc_id")
        downcast_rows = ((doc_id, ids.astype(id_type)) for doc_id, ids in encoded_rows)
        for file_index, documents in enumerate(
            iter(lambda: take_rows_by_tokens(downcast_rows, layout.file_tokens), [])
        ):
            file_name = (
                f"tokens-{partition_id:07d}-{file_index:05d}-{uuid.uuid4().hex}.arrow"
            )
            table = _build_sequence_table(documents, layout)
            filesystem, path = _resolve_filesystem(f"{folder}/{file_name}")
            with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
                sink, table.schema
            ) as writer:
                writer.write_table(table, layout.batch_sequences)
            counts = len(documents), sum(len(ids) for _, ids in documents), len(table)
            yield pa.record_batch(
                [[value] for value in (file_name, *counts)],
                ["file", "documents", "tokens", "sequences"],
            )

    texts = index_duplicates(docs, layout.file_tokens)
    sort_cols = [asc_nulls_last("doc_id"), asc("content"), asc("copy")]
    file_entries = (
        texts.rows.withColumn("content", xxhash64("text"))
        .repartitionByRange(encoding_tasks(spark, texts.bytes), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            write_partition,
            "file STRING, documents BIGINT, tokens BIGINT, sequences BIGINT",
        )
    )
    with small_batch_scope(spark):
        written_files = checkpoint_with_stats(file_entries)
    manifest = written_files.compact()
    for offset_col, count_col in (
        ("first_token", "tokens"),
        ("first_sequence", "sequences"),
    ):
        manifest = with_preceding_total(
            manifest,
            offset_col,
            [asc("file")],
            weight=count_col,
            rows=written_files.rows,
        )
    manifest.write.parquet(f"{folder}/{_MANIFEST}")
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from the token files in `folder`.

    Columns: `doc_id`, `start` (the token count of all preceding documents) and `input_ids` (little-endian
    unsigned 32-bit, including the end id). Files are read in parallel, one record batch at a time.
    """
    folder = FileSystem(spark, folder).qualified(folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _iter_document_batches(
                    _open(f"{folder}/{entry['file']}"), entry["first_token"]
                )

    return (
        spark.read.parquet(f"{folder}/{_MANIFEST}")
        .select("file", "first_token")
        .repartition(parallelism(spark), "file")
        .mapInArrow(read_partition, "doc_id BIGINT, start BIGINT, input_ids BINARY")
    )


class TokenSequences:
    """Random access by index to the sequences in `folder`, for training. Does not require a Spark session.

    Each item is `(input_ids, attention_mask)`. For local files, both Arrow arrays are views of the
    memory-mapped file, and `input_ids.to_numpy()` is also zero-copy.
    """

    def __init__(self, folder: str):
        filesystem, path = _resolve_filesystem(f"{folder}/{_MANIFEST}")
        manifest = (
            pq.read_table(path, filesystem=filesystem).sort_by("file").to_pydict()
        )
        self._locations = [f"{folder}/{file_name}" for file_name in manifest["file"]]
        self._first = manifest["first_sequence"]
        self._length = sum(manifest["sequences"])
        self._open = lru_cache(_MAX_OPEN_FILES)(_open)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        index = range(self._length)[index]
        file_index = bisect_right(self._first, index) - 1
        reader = self._open(self._locations[file_index])
        batch_index, row_index = divmod(
            index - self._first[file_index],
            int(reader.schema.metadata[b"batch_sequences"]),
        )
        batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix(
            "file://"
        ).removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _open(location: str) -> pa.RecordBatchFileReader:
    filesystem, path = _resolve_filesystem(location)
    return pa.ipc.open_file(filesystem.open_input_file(path))


def _build_sequence_table(
    documents: list[tuple[int | None, np.ndarray]], layout: TokenFileLayout
) -> pa.Table:
    doc_ids, token_ids = zip(*documents)
    sequence_length = layout.sequence_length
    offsets = lengths_to_offsets(list(map(len, token_ids)))
    padded_ids = np.concatenate(
        [
            *token_ids,
            np.full(-offsets[-1] % sequence_length, layout.pad_id, token_ids[0].dtype),
        ]
    )
    mask = np.ones(len(padded_ids), bool)
    mask[offsets[-1] :] = False
    doc_entries = pa.StructArray.from_arrays(
        [
            pa.array(doc_ids, pa.int64()),
            offsets[:-1] % sequence_length,
            np.diff(offsets),
        ],
        ["doc_id", "offset", "n_tokens"],
    )
    entry_offsets = np.searchsorted(
        offsets[:-1], np.arange(0, len(padded_ids) + 1, sequence_length)
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(
            pa.array(padded_ids), sequence_length
        ),
        "attention_mask": pa.FixedSizeListArray.from_arrays(
            pa.array(mask), sequence_length
        ),
        "documents": pa.ListArray.from_arrays(entry_offsets, doc_entries),
    }
    return pa.table(columns, metadata={"batch_sequences": str(layout.batch_sequences)})


def _iter_document_batches(
    reader: pa.RecordBatchFileReader, start: int
) -> Iterator[pa.RecordBatch]:
    pending_docs = deque()
    token_buffer = np.empty(0, ID_TYPE)
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        pending_docs += batch["documents"].flatten().to_pylist()
        token_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        token_buffer = np.concatenate(
            [token_buffer, token_ids.to_numpy()], dtype=ID_TYPE
        )
        doc_ids, offsets = [], [0]
        while pending_docs and offsets[-1] + pending_docs[0]["n_tokens"] <= len(
            token_buffer
        ):
            document = pending_docs.popleft()
            doc_ids.append(document["doc_id"])
            offsets.append(offsets[-1] + document["n_tokens"])
        if doc_ids:
            columns = (
                pa.array(doc_ids, pa.int64()),
                start + np.array(offsets[:-1]),
                to_binary_array(token_buffer, offsets),
            )
            yield pa.record_batch(list(columns), ["doc_id", "start", "input_ids"])
        start = start + offsets[-1]
        token_buffer = token_buffer[offsets[-1] :]
