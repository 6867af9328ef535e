"""Sample the documents most similar to a target corpus, using importance resampling (Xie et al., 2023).

Both corpora are modeled as bags of hashed word n-grams. The log probability ratios of the two models are
stored in one array, and a document's weight is the mean log ratio of its features. Adding Gumbel noise to
the weights and taking the top scores samples without replacement. Weights and scores are fixed-point
integers in thousandths, so results do not depend on summation order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from fundwright.llm.batches import flatten_bytes, split_by_bytes, small_batch_scope
from fundwright.llm.columns import TEXT_BYTES
from fundwright.llm.regular_sampling import with_rank
from fundwright.runtime import checkpoint_with_stats

SCALE = 1000

_SLICE_BYTES = 1 << 19
_BLOCK_WORDS = 1 << 17
_LONG_WORD_BYTES = 48

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Per-byte CRC-32 lookup table, applied to the inverted checksum.
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)],
    np.uint32,
)


class _TokenizedTexts:
    """A batch of texts split into words: runs of digits, letters and non-ASCII characters, with A-Z lowercased."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_bytes(texts)
        self._bytes = _LOWERCASE_TABLE[np.insert(data, offsets, ord(" "))]
        word_boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[self._bytes])) + 1
        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        self._firsts = np.searchsorted(self._starts, offsets + np.arange(len(offsets)))
        self.per_text = np.diff(self._firsts)

    def checksums(self, max_n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in blocks, the text index and CRC-32 of every space-joined n-gram of up to `max_n` words."""
        for block_start in range(0, len(self._starts), _BLOCK_WORDS):
            word_ids = np.arange(
                block_start, min(block_start + _BLOCK_WORDS, len(self._starts))
            )
            text_ids = np.searchsorted(self._firsts, word_ids, "right") - 1
            states = np.full(len(word_ids), 0xFFFFFFFF, np.uint32)
            for length in range(max_n):
                if length:
                    has_next = word_ids + 1 < self._firsts[text_ids + 1]
                    word_ids = word_ids[has_next] + 1
                    text_ids = text_ids[has_next]
                    states = _crc_step(states[has_next], ord(" "))
                self._absorb(states, word_ids)
                yield text_ids, ~states

    def _absorb(self, states: np.ndarray, word_ids: np.ndarray) -> None:
        """Update each CRC state in place with its word, vectorized across words one byte position at a time."""
        starts = self._starts[word_ids]
        lengths = self._ends[word_ids] - self._starts[word_ids]
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            states[i] = (
                zlib.crc32(self._bytes[starts[i] : starts[i] + lengths[i]], ~states[i])
                ^ 0xFFFFFFFF
            )
        active = np.flatnonzero(lengths <= _LONG_WORD_BYTES)
        offset = 0
        while len(active):
            states[active] = _crc_step(
                states[active], self._bytes[starts[active] + offset]
            )
            offset += 1
            active = active[lengths[active] > offset]


def _crc_step(states: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE[(states ^ byte) & 0xFF] ^ (states >> 8)


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-gram features of length 1 to `longest`, hashed into `buckets` by CRC-32. Every occurrence counts."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if min(self.longest, self.buckets) < 1:
            raise ValueError(
                f"Features need at least one word and one bucket, got {self}"
            )

    def counts(self, corpus: DataFrame) -> np.ndarray:
        """Count the features per bucket across all texts. Each task pre-aggregates before the shuffle."""
        # Avoid capturing `self` in the closure, which would require this class's imports on the executors.
        max_n, num_buckets = self.longest, self.buckets

        def count_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(num_buckets, np.int64)
            for texts in (
                chunk
                for batch in batches
                for chunk in split_by_bytes(batch["text"], _SLICE_BYTES)
            ):
                for _, checksums in _TokenizedTexts(texts).checksums(max_n):
                    np.add.at(totals, checksums % num_buckets, 1)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(totals), "features": totals[totals > 0]}
            )

        partial_counts = corpus.selectExpr(f"{TEXT_BYTES} AS text").mapInArrow(
            count_features, "bucket BIGINT, features BIGINT"
        )
        with small_batch_scope(corpus.sparkSession):
            buckets, feature_counts = (
                partial_counts.groupBy("bucket").sum("features").toArrow().columns
            )
        totals = np.zeros(self.buckets, np.int64)
        totals[buckets.to_numpy()] = feature_counts.to_numpy()
        return totals

    def gains(self, source: DataFrame, target: DataFrame) -> np.ndarray:
        """Return each bucket's scaled, floored log probability ratio of `target` to `source`, with add-one smoothing."""
        s = self.counts(source) + 1.0
        t = self.counts(target) + 1.0
        return np.array(
            [
                math.floor(SCALE * math.log(ratio))
                for ratio in t * s.sum() / (s * t.sum())
            ],
            np.int64,
        )

    def weigh(self, docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_features` and `weight`: the floored mean log ratio, or 0 without features."""
        max_n, num_buckets = self.longest, self.buckets
        broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

        def compute_slice_weights(texts: pa.Array) -> pa.Array:
            words, (feature_counts, ratio_sums) = _TokenizedTexts(texts), np.zeros(
                (2, len(texts)), np.int64
            )
            for text_ids, checksums in words.checksums(max_n):
                np.add.at(feature_counts, text_ids, 1)
                np.add.at(
                    ratio_sums,
                    text_ids,
                    broadcast_ratios.value[checksums % num_buckets],
                )
            columns = [
                words.per_text,
                feature_counts,
                ratio_sums // np.maximum(feature_counts, 1),
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_words", "n_features", "weight"]
            )

        @arrow_udf("n_words BIGINT, n_features BIGINT, weight BIGINT")
        def compute_weights(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    compute_slice_weights(chunk)
                    for chunk in split_by_bytes(texts, _SLICE_BYTES)
                ]
            )

        return docs.select(
            "doc_id", compute_weights(expr(TEXT_BYTES)).alias("weighed")
        ).select("doc_id", "weighed.*")


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: float,
    features: HashedNgrams = HashedNgrams(),
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Sample `percent` of the `docs` (`doc_id`, `text`) with at least `min_words`, weighted towards `target`.

    Returns one row per document: `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank`. Documents
    are ranked by descending score, with ties broken by the smaller id; `rank` is null for those not sampled.
    The sample size is rounded down. The noise depends only on `seed` and the id, so the sample is
    reproducible. The texts are scanned twice and never shuffled.

    Null or empty texts have no features and weight 0. Long texts are hashed in blocks, using a few times
    their size in memory. Duplicate rows all count and get consecutive ranks. A null id is hashed as an
    empty string and sorts last in ties. Empty `docs` returns no rows; an empty `target` is treated as a
    uniform distribution over the buckets. Other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError(
            f"The share to draw must lie between 0 and 100 percent, got {percent}"
        )
    id_hash = f"bigint(conv(substr(sha2(concat('{seed}:', coalesce(string(doc_id), '')), 256), 1, 8), 16, 10))"
    gumbel_noise = f"floor(-{SCALE}D * ln(-ln(({id_hash} + 0.5D) / {2**32}D)))"
    is_eligible = f"n_words >= {min_words}"
    weighted = features.weigh(docs, features.gains(docs, target))
    with small_batch_scope(docs.sparkSession):
        scored = checkpoint_with_stats(
            weighted.selectExpr("*", f"weight + {gumbel_noise} AS score"),
            f"count_if({is_eligible}) AS pool",
        )

    eligible_count = scored.figures["pool"]
    sort_keys = ["-score", "doc_id IS NULL", "coalesce(doc_id, 0)"]
    return (
        with_rank(
            scored.frame.filter(is_eligible), "rank", sort_keys, rows=eligible_count
        )
        .withColumn(
            "rank",
            expr(
                f"IF(rank <= {eligible_count * Fraction(str(percent)) // 100}, rank, NULL)"
            ),
        )
        .unionByName(
            scored.frame.filter(f"NOT {is_eligible}"), allowMissingColumns=True
        )
    )
