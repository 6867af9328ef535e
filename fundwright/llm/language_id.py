"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are lowercased and every run of other characters is collapsed to one space. Training counts the
n-grams of all labeled texts, pre-aggregating within each task. The resulting log-probability matrix has a
fixed size regardless of corpus size; it is broadcast, and each batch of texts is scored against it as a
sparse matrix.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, struct

from fundwright.functions.sql import double
from fundwright.llm.batches import lengths_to_offsets, decode_utf8, split_by_bytes
from fundwright.llm.columns import TEXT_BYTES, unpack_struct

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 18
_CHARS_AT_ONCE = 1 << 19
_LANGUAGE_BATCH_SIZE = 32
_SPACE = ord(" ")
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_OUTPUT_COLUMNS = ("lang_pred", "score", "coverage")


class SparseCounts(NamedTuple):
    """A partial text-by-bucket count matrix: row `texts[n]` holds the `buckets` from `starts[n]` to the next start."""

    texts: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class Features:
    """Character n-gram features of length 1 to `longest`, hashed into `2 ** bits` buckets."""

    longest: int = 3
    bits: int = 18

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bits <= 24:
            raise ValueError(
                f"N-grams need a character, and buckets 1 to 24 bits: {self}"
            )

    def counts(self, texts: pa.Array) -> Iterator[SparseCounts]:
        """Yield partial counts that sum to the n-gram counts of `texts`. Texts without letters are skipped."""
        row_offset = 0
        for chunk in split_by_bytes(texts, _SLICE_BYTES):
            rows, chars, bounds = _normalize_texts(chunk, self.longest - 1)
            for start in range(0, bounds[-1], _CHARS_AT_ONCE):
                stop = min(start + _CHARS_AT_ONCE, bounds[-1])
                overlapping = np.flatnonzero(
                    (bounds[:-1] < stop) & (bounds[1:] > start)
                )
                hashes = np.zeros(stop - start, np.uint32)
                for offset in range(self.longest):
                    hashes ^= chars[start + offset : stop + offset]
                    hashes *= _HASH_MULTIPLIER
                    buckets = (hashes >> 32 - self.bits).astype(np.intp)
                    yield SparseCounts(
                        row_offset + rows[overlapping],
                        np.maximum(bounds[overlapping] - start, 0),
                        buckets,
                    )
            row_offset += len(chunk)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A log-prior and a row of log-probabilities per language. Buckets not `seen` in training are ignored."""

    features: Features
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    seen: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred`, `score` and `coverage` for each of `texts`, given as UTF-8 bytes."""
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        ngram_counts, seen_counts = np.zeros((2, len(texts)))
        for rows, starts, buckets in self.features.counts(texts):
            for total, weights in zip(
                [*log_likelihoods, seen_counts], [*self.log_probabilities, self.seen]
            ):
                total[rows] += np.add.reduceat(
                    weights.take(buckets), starts, dtype=np.float64
                )
            ngram_counts[rows] += np.diff(starts, append=len(buckets))
        best_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            # Each character is counted once per n-gram length, so scale down to avoid overconfident scores.
            logits = (
                log_likelihoods[:, ngram_counts > 0] / self.features.longest
                + self.log_priors[:, None]
            )
            best_index[ngram_counts > 0] = logits.argmax(axis=0)
            score[ngram_counts > 0] = 1 / np.exp(logits - logits.max(axis=0)).sum(
                axis=0
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays(
            [labels, score, seen_counts / np.maximum(ngram_counts, 1)], _OUTPUT_COLUMNS
        )

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column that applies `classify` to the `text` column."""
        features = self.features
        languages = self.languages
        log_priors = self.log_priors
        broadcast_weights = spark.sparkContext.broadcast(
            (self.log_probabilities, self.seen)
        )

        @arrow_udf("lang_pred STRING, score DOUBLE, coverage DOUBLE")
        def identify_language(texts: pa.Array) -> pa.Array:
            return LanguageModel(
                features, languages, log_priors, *broadcast_weights.value
            ).classify(texts)

        # Mark the UDF nondeterministic so that pushing down a filter on its result does not evaluate it twice.
        return identify_language.asNondeterministic()(expr(TEXT_BYTES))


def train_language_model(
    docs: DataFrame,
    *,
    features: Features = Features(),
    smoothing: float = 0.1,
    max_languages: int = 128,
) -> LanguageModel:
    """Train a model on the full `text` of every row of `docs` with a non-null `lang`.

    Duplicate rows each count, and a text without letters only contributes to its language's prior. With no
    labeled rows the model has no languages. More than `max_languages` labels raise `ValueError`, because that
    limit and the bucket count bound the data that is collected and broadcast: about 1 MB per language.
    """
    labeled = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{TEXT_BYTES} AS text"
    )
    docs_per_lang = dict(
        sorted(labeled.groupBy("lang").count().take(max_languages + 1))
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} different values of lang"
        )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                counts = counts_by_lang.setdefault(
                    lang, np.zeros(1 << features.bits, np.int64)
                )
                for partial_counts in features.counts(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    counts += np.bincount(partial_counts.buckets, minlength=len(counts))
                if len(counts_by_lang) > _LANGUAGE_BATCH_SIZE:
                    yield _counts_to_batch(*counts_by_lang.popitem())
        yield from (_counts_to_batch(*item) for item in counts_by_lang.items())

    totals = (
        labeled.mapInArrow(count_ngrams, "lang STRING, bucket INT, count BIGINT")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(docs_per_lang), 1 << features.bits), np.float32)
    lang_indices = pc.index_in(
        totals["lang"], pa.array(list(docs_per_lang), totals["lang"].type)
    )
    counts[lang_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    seen = counts.any(axis=0)
    for row in counts:
        row[seen] = np.log(
            (row[seen] + smoothing)
            / (row.sum(dtype=np.float64) + smoothing * seen.sum())
        )
    doc_counts = np.array(list(docs_per_lang.values()), np.float64)
    return LanguageModel(
        features,
        tuple(docs_per_lang),
        np.log(doc_counts / doc_counts.sum()),
        counts,
        seen,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each row of `docs`, predicted from its full `text` only.

    Adds `lang_pred`, its posterior probability `score`, and `coverage`: the fraction of the text's n-grams
    seen in training, which is low for scripts the model was not trained on. Existing columns with these
    names are replaced. Ties go to the alphabetically first language. A text that is null or has no letters
    is `und` with a score of 0, as is every text if the model has no languages. There is no shuffle;
    duplicate rows are preserved and empty input returns no rows.
    """
    predicted = docs.select(
        struct("*").alias("row"), model.prediction(docs.sparkSession).alias("found")
    )
    return predicted.select(
        *unpack_struct("row", docs.columns, without=_OUTPUT_COLUMNS), "found.*"
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Keep the rows of `docs` whose predicted language meets both thresholds, and set `lang` to that language."""
    is_confident = f"found.score >= {double(min_score)} AND found.coverage >= {double(min_coverage)}"
    return (
        docs.select(
            struct("*").alias("row"), model.prediction(docs.sparkSession).alias("found")
        )
        .filter(f"found.lang_pred <> '{UNDETERMINED}' AND {is_confident}")
        .select(col("row").withField("lang", col("found.lang_pred")).alias("row"))
        .select("row.*")
    )


def _counts_to_batch(lang: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts).astype(np.int32)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(buckets)),
            "bucket": buckets,
            "count": counts[buckets],
        }
    )


def _normalize_texts(
    texts: pa.Array, lookahead: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the `texts` with letters, their concatenated normalized code points, and their offsets.

    `lookahead` spaces are added before each text and after the last one, so no n-gram spans two texts.
    """
    padding = " " * lookahead
    padded = [f"{padding}{text} " for text in decode_utf8(texts)]
    lengths = np.array(list(map(len, padded)))
    starts = lengths_to_offsets(lengths)[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")

    char_map = np.full(max(code_points.max() + 1, 128), _SPACE, np.uint32)
    is_letter = np.zeros(max(code_points.max() + 1, 128), bool)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points >= 128]).tolist(),
    ]:
        category = unicodedata.category(chr(code_point))[0]
        is_letter[code_point] = category == "L"
        if category in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    chars = char_map.take(code_points)
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), starts)

    keep_mask = chars != _SPACE
    keep_mask[1:] |= chars[:-1] != _SPACE
    keep_mask[starts[:, None] + np.arange(lookahead)] = True
    keep_mask &= np.repeat(has_letter, lengths)
    bounds = lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)[has_letter]
    )
    return (
        np.flatnonzero(has_letter),
        np.pad(chars[keep_mask], (0, lookahead), constant_values=_SPACE),
        bounds,
    )
