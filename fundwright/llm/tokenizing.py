"""Encode texts as token IDs using a `tokenizers` vocabulary file.

Most words in a corpus are repeats, so texts are split at boundaries that no token can span, and each
distinct word is encoded once per task and cached. Plain alphabetic words go directly to the subword
model. The resulting IDs are identical to those the tokenizer produces for the whole text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from fundwright.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    decode_utf8,
    flatten_bytes,
    split_by_bytes,
)

ID_TYPE = np.dtype("<u4")

_TASK_BYTES = 128 << 20
_SLICE_BYTES = 6 << 20
_TOKENIZER_BATCH_BYTES = 16 << 10
_REMEMBERED_BYTES = 6 << 20

# A plain word is a run of Latin-1 letters, with at most one leading whitespace and one trailing punctuation mark.
_SPACES, _MARKS = " \n", ".,;:!?"
_LETTERS = "".join(filter(str.isalpha, map(chr, (*range(0x80), *range(0xC0, 0x100)))))
_PLAIN_WORD_PATTERN = (
    rf"^[{_SPACES}]?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+[{_MARKS}]?$"
)
# Terminates each plain word when a batch is encoded as one text. Safe because plain words contain no digits.
_SEPARATOR = "0"

# Covers every type of word boundary, in contexts that expose a tokenizer whose output depends on text across it.
_PROBE_TEXT = "It's one of the   cases, 12.5: No. 3; why?! Done.\n\nÉté à  Noël \n \tΟΔΟΣ (x)\n  東京 , 'll e.g. end.  "


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file on the driver and broadcast it to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encoding_tasks(spark: SparkSession, text_bytes: int) -> int:
    """Return a task count that is a multiple of the core count, with tasks large enough to benefit from the word cache."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(text_bytes / _TASK_BYTES / num_cores))


def encode_rows(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Broadcast,
    end_id: int,
    *key_cols: str,
) -> Iterator[tuple]:
    """Yield a tuple per input row: its `key_cols` values followed by the token IDs of its `text`."""
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(vocabulary.value, end_id)
        yield from zip(
            *(batch[key].to_pylist() for key in key_cols), encoder.encode(batch["text"])
        )


def take_rows_by_tokens(rows: Iterator[tuple], tokens: int) -> list[tuple]:
    """Consume rows from `encode_rows`, up to and including the one that brings the token count to `tokens` or more."""
    selected_rows = []
    while tokens > 0 and (row := next(rows, None)):
        selected_rows.append(row)
        tokens -= len(row[-1])
    return selected_rows


class PlainWordEncoder:
    """Encodes plain words using only a tokenizer's subword model.

    Normalization and pre-tokenization cost more than the model itself, so their output is precomputed
    for every character a plain word can contain and applied with `str.translate`.
    """

    def __init__(self, tokenizer: Tokenizer):
        def preprocess(word: str) -> str:
            word = (
                tokenizer.normalizer.normalize_str(word)
                if tokenizer.normalizer
                else word
            )
            pre_tokenizer = tokenizer.pre_tokenizer
            return (
                " ".join(part for part, _ in pre_tokenizer.pre_tokenize_str(word))
                if pre_tokenizer
                else word
            )

        self._forms = str.maketrans(
            {letter: preprocess(letter) for letter in _LETTERS}
            | {space: preprocess(f"{space}a").removesuffix("a") for space in _SPACES}
            | {mark: preprocess(f"a{mark}").removeprefix("a") for mark in _MARKS}
            | {_SEPARATOR: f" {_SEPARATOR} "}
        )
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    def ids(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word, packed as bytes."""
        data, offsets = flatten_bytes(words)
        text = (
            np.insert(data, offsets[1:], ord(_SEPARATOR))
            .tobytes()
            .decode()
            .translate(self._forms)
        )
        ids = np.array(
            self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
        separator_indices = np.flatnonzero(ids == ids[-1:])
        return to_binary_array(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(separator_indices))),
        )


class Encoder:
    """Encodes texts without adding special tokens, and appends `end_id` to each.

    A probe text detects vocabularies whose tokens can span words; these fall back to encoding whole texts.
    A second probe checks whether the vocabulary is compatible with `PlainWordEncoder`.
    """

    def __init__(self, vocabulary: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._words = self._word_ids = pa.array([], pa.binary())
        self.by_word = self._agrees_on_probe()
        self._plain_words = PlainWordEncoder(self._tokenizer)
        self.by_model = self.by_word and self._agrees_on_plain_words()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text. `texts` must contain non-null UTF-8 bytes."""
        for chunk in split_by_bytes(texts, _SLICE_BYTES):
            data, text_offsets = flatten_bytes(chunk)
            is_boundary = (
                _find_word_boundaries(data)
                if self.by_word
                else np.zeros(len(data) + 1, bool)
            )
            is_boundary[text_offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            id_bytes, id_offsets = flatten_bytes(
                self._ids_of(to_binary_array(data, word_offsets))
            )
            text_ends = (
                id_offsets[np.searchsorted(word_offsets, text_offsets[1:])]
                // ID_TYPE.itemsize
            )
            ids = np.insert(id_bytes.view(ID_TYPE), text_ends, self._end_id)
            stops = (text_ends + np.arange(1, len(text_ends) + 1)).tolist()
            yield from (ids[start:stop] for start, stop in zip([0, *stops], stops))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        num_cached = len(self._words)
        # Use the system memory pool because Arrow's default allocator would retain the large hash table's memory.
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self._words, words]), memory_pool=pa.system_memory_pool()
        )
        self._words = dict_array.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._new_ids(self._words[num_cached:])]
        )
        return self._word_ids.take(dict_array.indices[num_cached:])

    def _new_ids(self, words: pa.Array) -> pa.Array:
        is_plain = (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
            & self.by_model
        )
        other_ids = map(
            self._library_ids,
            split_by_bytes(words.filter(~is_plain), _TOKENIZER_BATCH_BYTES),
        )
        plain_ids = map(
            self._plain_words.ids,
            split_by_bytes(words.filter(is_plain), _TOKENIZER_BATCH_BYTES),
        )
        indices = (
            np.where(
                is_plain, np.sum(~is_plain) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([words[:0], *other_ids, *plain_ids]).take(indices)

    def _library_ids(self, texts: pa.Array) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                list(decode_utf8(texts)), add_special_tokens=False
            )
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _agrees_on_probe(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [" a  ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])], pa.binary()
        )
        data, offsets = flatten_bytes(probe)
        words = to_binary_array(
            data, np.union1d(np.flatnonzero(_find_word_boundaries(data)), offsets)
        )
        return np.array_equal(
            flatten_bytes(self._library_ids(words))[0],
            flatten_bytes(self._library_ids(probe))[0],
        )

    def _agrees_on_plain_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            set(token.content) <= set(_SPACES + _LETTERS + _MARKS)
            for token in added_tokens
        ):
            return False
        word_parts = product(
            ["", *_SPACES], [_LETTERS, "The", "aB", "été"], ["", *_MARKS]
        )
        words = pa.array(map("".join, word_parts), pa.binary())
        return self._plain_words.ids(words).equals(self._library_ids(words))


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that form a word boundary, indexed by `previous + 256 * next`."""
    table = np.zeros((256, 256), bool)
    # Final UTF-8 bytes of the non-ASCII whitespace characters.
    whitespace_end_bytes = {*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF}
    visible_bytes = [
        byte
        for byte in (*range(0x21, 0x7F), *range(0x80, 0xC0))
        if byte not in whitespace_end_bytes
    ]
    table[np.ix_(list(_SPACES.encode()), visible_bytes)] = True
    table[
        np.ix_(
            list(_MARKS.encode()), [byte for byte in range(128) if chr(byte).isalpha()]
        )
    ] = True
    return table.ravel()


_WORD_BOUNDARY_TABLE = _build_word_boundary_table()


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries: whitespace after a visible character, or punctuation after an ASCII letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _WORD_BOUNDARY_TABLE[
        data[1:].astype(np.uint16) << 8 | data[:-1]
    ]
    return is_boundary
