"""License notice detection using MinHash LSH over sliding windows, verified by shingle containment.

A notice is a tiny part of a document, so whole-document similarity can't detect it. Instead, texts are
split into overlapping windows of a few word shingles, and templates into segments short enough that
any occurrence is fully contained in some window. A template is a candidate for a window if they share
a MinHash band. Each candidate is then verified by an exact comparison of the template's shingles with
those around the window. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from fundwright.functions.sql import double, exprs, string_literals
from fundwright.llm.columns import DOCUMENT_KEY, TEXT
from fundwright.llm.license_templates import TEMPLATES, LicenseTemplate
from fundwright.operators.frames import with_columns_evaluated_once
from fundwright.runtime import MeasuredFrame, checkpoint_with_stats

# Tokenize the colon of a "License:" field as a word, to distinguish the field from ordinary prose.
_WORDS = (
    rf"""regexp_extract_all(lower({TEXT}), r'[\p{{L}}\p{{N}}]+|:(?<=license"?:)', 0)"""
)


@dataclass(frozen=True)
class LshBanding:
    """LSH settings for windows of `window` shingles, `stride` apart, that find a notice with probability `recall`.

    A template segment covers only part of a window, so their Jaccard similarity is low even for an exact match.
    Single-row bands suit this case: more rows per band would need many more bands for the same recall.
    """

    shingle_words: int = 3
    window: int = 8
    stride: int = 6
    band_rows: int = 1
    recall: float = 0.999
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            min(self.shingle_words, self.band_rows) > 0
            and 0 < self.stride < self.window
            and 0 < self.recall < 1
        ):
            raise ValueError(
                f"Sizes must be positive, windows must overlap and recall lie between 0 and 1: {self}"
            )

    @property
    def piece(self) -> int:
        """Template segment length: the maximum number of consecutive shingles guaranteed to fit in one window."""
        return self.window - self.stride + 1

    def bands(self, min_shingles: int) -> int:
        """Return the bands needed to reach `recall` on one matching segment, given the shortest template's size."""
        similarity = min(min_shingles, self.piece) / self.window
        return (
            math.ceil(
                math.log1p(-self.recall) / math.log1p(-(similarity**self.band_rows))
            )
            if similarity < 1
            else 1
        )

    def band_keys(
        self, df: DataFrame, num_bands: int, *, width: int, stride: int
    ) -> DataFrame:
        """Explode `df` to one row per window and band, replacing `words` with the window's `start` and `band_key`."""
        passthrough_cols = [name for name in df.columns if name != "words"]
        last_start = f"size(hashes) - {self.shingle_words}"

        def shingle_hash_expr(offset: int) -> str:
            word_hashes = (
                f"hashes[least(start + {offset}, {last_start}) + {n}]"
                for n in range(self.shingle_words)
            )
            return (
                f"xxhash64({', '.join(word_hashes)}) & {2**32 - 1} AS shingle_{offset}"
            )

        # Multiplying by an odd number permutes 32-bit hashes and is much cheaper than rehashing.
        rng = random.Random(self.seed)
        factor_cols = [f"factor_{row}" for row in range(self.band_rows)]
        band_factors = (
            ", ".join(
                f"{rng.getrandbits(31) | 1}L AS {factor}" for factor in factor_cols
            )
            for _ in range(num_bands)
        )
        permuted_hashes = (
            [f"shingle_{offset} * {factor} & {2**32 - 1}" for offset in range(width)]
            for factor in factor_cols
        )
        minhashes = (f"least({', '.join(values)})" for values in permuted_hashes)
        return (
            df.selectExpr(
                *passthrough_cols, "transform(words, word -> hash(word)) AS hashes"
            )
            .selectExpr(
                "*",
                f"explode(IF({last_start} < 0, array(), sequence(0, {last_start}, {stride}))) AS start",
            )
            .selectExpr(
                *passthrough_cols, "start", *map(shingle_hash_expr, range(width))
            )
            .selectExpr(
                "*",
                f"inline(array({', '.join(f'struct({band})' for band in band_factors)}))",
            )
            .selectExpr(
                *passthrough_cols,
                "start",
                f"xxhash64(shiftleft(factor_0, 32) + {', '.join(minhashes)}) AS band_key",
            )
        )

    def shingles(self, words_col: str) -> str:
        """Return a SQL expression for the shingles of the array column `words_col`, as strings in text order."""
        starts = f"slice(sequence(1, size({words_col})), 1, greatest(size({words_col}) - {self.shingle_words - 1}, 0))"
        return f"transform({starts}, n -> array_join(slice({words_col}, n, {self.shingle_words}), ' '))"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_containment: float = 0.8,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Detect licenses named or quoted in `docs` (`doc_id`, `text`), returning one row per document and license.

    Output columns: `doc_id`, `license`, `category`, `containment` (the fraction of the template's distinct
    shingles found close together), and the `first_word` and exclusive `end_word` of the best match. Matching
    ignores case, punctuation and line breaks. Overlapping matches, such as two versions of a license, are
    ranked by shared shingle count and then by containment. Only the best is kept, or all of them on a tie.

    Documents without a notice, including null and empty texts, produce no rows. Rows with the same id and
    text are treated as one document, and the id may be null. Other columns are ignored. Empty input
    produces empty output.

    Each text is scanned once, in time linear in its length and number of notices. The small template
    table is broadcast, and only the words around each candidate match are shuffled.
    """
    template_table = _build_template_table(docs.sparkSession, templates, banding)
    num_bands = banding.bands(template_table.figures["shortest"])
    template_words = template_table.frame.selectExpr(
        "template", "span", "wording AS words"
    )
    lsh_index = checkpoint_with_stats(
        banding.band_keys(template_words, num_bands, width=banding.piece, stride=1)
        .drop("start")
        .distinct()
    )

    tokenized_docs = with_columns_evaluated_once(
        docs.select("doc_id", "text"), {"document": DOCUMENT_KEY, "words": _WORDS}
    )
    windows = banding.band_keys(
        tokenized_docs.selectExpr("document", "words", "words AS whole"),
        num_bands,
        width=banding.window,
        stride=banding.stride,
    )
    candidates = (
        windows.join(broadcast(lsh_index.frame), "band_key")
        .selectExpr("*", "greatest(start - start % span - span, 0) AS since")
        .selectExpr(
            "document",
            "template",
            "since",
            f"slice(whole, since + 1, 3 * span + {banding.window}) AS nearby",
        )
        .distinct()
        .join(broadcast(template_table.frame), "template")
    )
    return _select_best_matches(
        _verify_candidates(candidates, banding, min_containment),
        3 * template_table.figures["longest"] + banding.window,
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], banding: LshBanding
) -> MeasuredFrame:
    if not templates:
        raise ValueError("A scan needs at least one template")
    template_structs = ", ".join(
        f"struct({template_id}, {string_literals(template[:3])}, CAST(array({string_literals(template.telling)}) AS ARRAY<STRING>))"
        for template_id, template in enumerate(templates)
    )
    required_shingles = f"flatten(transform(transform(telling, text -> {_WORDS}), phrase -> {banding.shingles('phrase')}))"
    table = checkpoint_with_stats(
        spark.range(1, numPartitions=1)
        .selectExpr(
            f"inline(array({template_structs})) AS (template, license, category, text, telling)"
        )
        .selectExpr(
            "* EXCEPT (text, telling)",
            f"{_WORDS} AS wording",
            f"{required_shingles} AS required",
        )
        .selectExpr(
            "*",
            "size(wording) AS span",
            f"array_distinct({banding.shingles('wording')}) AS wanted",
        ),
        "min(size(wanted)) AS shortest",
        "max(span) AS longest",
    )
    if not table.figures["shortest"]:
        raise ValueError(f"Every template needs at least {banding.shingle_words} words")
    return table


def _verify_candidates(
    candidates: DataFrame, banding: LshBanding, min_containment: float
) -> DataFrame:
    """Verify each candidate template against the words within one template length of its matching window."""
    match_struct = f"""struct(size(shared) AS shared, size(shared) / size(wanted) AS containment,
        since + array_min(found) - 1 AS first_word, since + array_max(found) + {banding.shingle_words - 1} AS end_word,
        license, category)"""
    is_match = f"size(shared) / size(wanted) >= {double(min_containment)} AND size(array_except(required, present)) = 0"
    return (
        candidates.selectExpr("*", f"{banding.shingles('nearby')} AS present")
        .selectExpr("*", "array_intersect(wanted, present) AS shared")
        .selectExpr(
            "*",
            "transform(shared, shingle -> array_position(present, shingle)) AS found",
        )
        .selectExpr(
            "document",
            f"explode(IF({is_match}, array({match_struct}), array())) AS match",
        )
    )


def _select_best_matches(matches: DataFrame, max_match_words: int) -> DataFrame:
    """Drop matches that overlap a better one, then keep the best per document and license (earliest on a tie).

    No match exceeds `max_match_words` words, so a range window in text order only needs to compare nearby matches.
    """

    def score_expr(match_col: str) -> str:
        return f"struct({match_col}.shared, {match_col}.containment)"

    overlaps = "other.first_word < match.end_word AND match.first_word < other.end_word"
    is_better = f"{score_expr('other')} > {score_expr('match')}"
    window_spec = f"PARTITION BY document ORDER BY match.first_word RANGE BETWEEN {max_match_words} PRECEDING AND {max_match_words} FOLLOWING"
    return (
        matches.selectExpr("*", f"collect_list(match) OVER ({window_spec}) AS rivals")
        .filter(f"NOT exists(rivals, other -> {overlaps} AND {is_better})")
        .groupBy("document", "match.license")
        .agg(
            *exprs(
                f"max_by(match, struct({score_expr('match')}, -match.first_word, -match.end_word)) AS best"
            )
        )
        .selectExpr(
            "document.id AS doc_id",
            "license",
            "best.category",
            "best.containment",
            "best.first_word",
            "best.end_word",
        )
    )
