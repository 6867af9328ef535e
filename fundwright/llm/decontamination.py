"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

In each window of `w` consecutive `k`-gram hashes, the minimum is selected as a fingerprint (Schleimer,
Wilkerson and Aiken, 2003). Two texts that share `w + k - 1` words select the same n-gram there, so a join on
fingerprints finds every such passage. Each match is then extended in both directions on the actual words,
which makes the result exact. The extended passage is part of the join key, so a boilerplate phrase shared by
many items and documents never causes a many-to-many join explosion.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fundwright.functions.sql import exprs, text
from fundwright.llm.columns import TEXT
from fundwright.llm.repeats import COPY_COUNT_AGGREGATES, left_join_skewed
from fundwright.operators.frames import with_columns_evaluated_once
from fundwright.operators.joins import lookup, prefilter_by_hash
from fundwright.runtime import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_stats,
    rows_per_task,
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# `lower` is much faster, but is only used on ASCII text because it also changes letters outside A-Z.
_LOWERCASED_TEXT = f"""IF(length({TEXT}) = octet_length({TEXT}), lower({TEXT}),
    translate({TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"""
_WORDS = f"regexp_extract_all({_LOWERCASED_TEXT}, r'{_WORD_PATTERN}', 0)"
# Tokenizes the original-case text into the same words, alternating with the delimiters between them.
_DELIMITER_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_OR_DELIMITER_PATTERN = f"[{_DELIMITER_CHARS}]+|[^{_DELIMITER_CHARS}]+"

# Every text emits one empty sentinel row with this fingerprint, so texts without matches are not dropped.
_PLACEHOLDER = 0
_DOCUMENT_COLUMNS = "row", "doc_id", "n_words"
_PASSAGE_KEY = "fingerprint", "leftwards", "passage"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, min_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Find the passages that each row of `docs` (`doc_id`, `text`) shares with `benchmark` (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A passage matches
    if it has `min_words` consecutive words of an item, or all words of a shorter item. `gram_words` does
    not affect the result: longer n-grams produce more fingerprints but fewer false positives.

    Returns `doc_id`, `n_words`, the word `spans` of matching passages (`start` and exclusive `end`, merged
    when overlapping or adjacent) and the sorted, distinct `item_ids` they match.

    Null or empty texts have no words. Duplicate rows and null ids each get their own output row. An item
    with a null id produces spans but is not listed. Empty `docs` returns no rows, and an empty `benchmark`
    yields no spans. Texts of any length are processed in full, in linear time. Other columns are ignored.
    """
    if not 1 <= gram_words <= min_words:
        raise ValueError(
            f"A gram needs between 1 and {min_words} words, got {gram_words}"
        )
    items = checkpoint(
        _with_words(benchmark, "item_id")
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"least(size(words), {min_words}) AS needed",
            f"least(size(words), {gram_words}) AS own_k",
        )
    )
    passage_lengths = sorted(
        length for (length,) in items.select("needed").distinct().collect()
    )
    gram_sizes = {
        length: min(length, gram_words) for length in passage_lengths or [min_words]
    }
    window_sizes = {k: length - k + 1 for length, k in reversed(gram_sizes.items())}
    context_size = min_words - gram_words
    item_anchors = _with_context(
        _winnow_fingerprints(items, window_sizes).filter("k = own_k"),
        context_size,
        ["item_id", "needed"],
    )
    index, owner_lists = _build_passage_index(
        _extend_anchors(item_anchors, gram_sizes).filter(
            "span.end - span.start = needed"
        )
    )
    fingerprints = index.frame.select("fingerprint").union(
        docs.sparkSession.range(_PLACEHOLDER, _PLACEHOLDER + 1)
    )

    # Row ids can change when a task is retried, so they are checkpointed before being used as grouping keys.
    tokenized_docs = _with_words(docs, "doc_id").selectExpr(
        "*", "size(words) AS n_words", "monotonically_increasing_id() AS row"
    )
    candidates = prefilter_by_hash(
        _winnow_fingerprints(tokenized_docs, window_sizes),
        checkpoint_with_stats(fingerprints.distinct()),
        "fingerprint",
    )
    anchors = checkpoint(_with_context(candidates, context_size, _DOCUMENT_COLUMNS))
    matches = lookup(
        _extend_anchors(anchors, gram_sizes), index, _PASSAGE_KEY, spread_by="row, at"
    )
    spans_by_owners = matches.groupBy(*_DOCUMENT_COLUMNS, "owners").agg(
        *exprs("collect_set(span) AS found")
    )
    item_matches = lookup(spans_by_owners, owner_lists, ["owners"], spread_by="row")
    return _merge_document_spans(
        anchors.filter("k = 0").select(*_DOCUMENT_COLUMNS), item_matches
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    placeholder: str = "[removed]",
    min_words: int = 10,
    gram_words: int = 6,
) -> DataFrame:
    """Replace each span from `find_contamination`, first word through last, with `placeholder`.

    Redacting spans avoids dropping a whole book over one quoted question. All rows and other columns are
    preserved, as are the rest of each text, clean texts and null texts. Spans are joined back on a hash of
    the text, so ids may be null, duplicated or absent. If the placeholder contains no word, the words on
    either side of a removed span become adjacent and can form a new matching passage.
    """
    hashed_docs = docs.selectExpr(
        "struct(*) AS whole", f"unhex(sha2({TEXT}, 256)) AS digest"
    )
    texts_by_digest = hashed_docs.selectExpr("digest AS doc_id", "whole.text")
    redactions = (
        find_contamination(
            texts_by_digest, benchmark, min_words=min_words, gram_words=gram_words
        )
        .groupBy(*exprs("doc_id AS digest"))
        .agg(*exprs("first(spans) AS spans", "count(*) AS copies"))
        .filter(f"size(spans) > 0 OR copies > {rows_per_task(docs.sparkSession)}")
    )
    # With the prepended space, word n is token 2n + 1.
    tokens = f"IF(size(spans) > 0, regexp_extract_all(concat(' ', whole.text), r'{_WORD_OR_DELIMITER_PATTERN}', 0), NULL)"
    start = "coalesce(2 * get(spans, n - 1).end, 0)"
    stop = "coalesce(2 * get(spans, n).start + 1, size(runs))"
    clean_segments = f"transform(sequence(0, size(spans)), n -> array_join(slice(runs, {start} + 1, {stop} - {start}), ''))"
    redacted_text = expr(
        f"IF(runs IS NULL, whole.text, substr(array_join({clean_segments}, {text(placeholder)}), 2))"
    )
    joined = with_columns_evaluated_once(
        left_join_skewed(
            hashed_docs,
            checkpoint_with_stats(redactions, *COPY_COUNT_AGGREGATES),
            "digest",
        ),
        {"runs": tokens},
    )
    return joined.select(
        col("whole").withField("text", redacted_text).alias("whole")
    ).select("whole.*")


def count_item_exposure(contamination: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count the `find_contamination` rows that match each distinct, non-null `item_id`, as `n_documents`.

    A model trained on those documents can still be evaluated fairly on the items with a count of zero.
    """
    all_items = benchmark.filter("item_id IS NOT NULL").selectExpr(
        "item_id", "0L AS quotes"
    )
    matched_items = contamination.selectExpr(
        "explode(item_ids) AS item_id", "1L AS quotes"
    )
    return (
        all_items.union(matched_items)
        .groupBy("item_id")
        .agg(*exprs("sum(quotes) AS n_documents"))
    )


def _with_words(table: DataFrame, key: str) -> DataFrame:
    return with_columns_evaluated_once(
        table.select(key, "text"), {"words": _WORDS}
    ).drop("text")


def _winnow_fingerprints(
    texts: DataFrame, window_sizes: Mapping[int, int]
) -> DataFrame:
    """Return one row per winnowed n-gram of `words`, with its size `k`, start position `at` and `fingerprint`.

    `window_sizes` maps each n-gram size to its window size. Windows are exploded into rows because Spark
    generates code for row expressions but interprets loops over arrays. Each row also computes the previous
    window's minimum, and emits its own only if it differs. The low 32 bits of each hash hold the n-gram's
    position, so the minimum also encodes its location and ties resolve to the leftmost n-gram.
    """

    def gram_hash_sql(k: int, n: int) -> str:
        words = ", ".join(f"word_{n + offset}" for offset in range(k))
        return f"shiftleft(xxhash64({words}), 32) | (first + {n - 1}) AS gram_{k}_{n}"

    def min_position_sql(k: int, window_size: int) -> str:
        grams = [f"gram_{k}_{n}" for n in range(window_size + 1)]
        previous_min, current_min = (
            (f"least({', '.join(window)})" for window in (grams[:-1], grams[1:]))
            if window_size > 1
            else grams
        )
        is_new = f"first BETWEEN 0 AND size(words) - {k + window_size - 1} AND (first = 0 OR {current_min} <> {previous_min})"
        return f"IF({is_new}, int({current_min} & {2**31 - 1}), NULL)"

    num_word_columns = max(map(sum, window_sizes.items()), default=0)
    positions = ", ".join(
        ["IF(first < 0, 0, NULL)", *starmap(min_position_sql, window_sizes.items())]
    )
    return (
        with_columns_evaluated_once(
            texts, {"hashes": "transform(words, word -> xxhash64(word))"}
        )
        .selectExpr("*", "explode(sequence(-1, size(words) - 1)) AS first")
        .selectExpr(
            "*",
            *(
                f"get(hashes, first + {n - 1}) AS word_{n}"
                for n in range(num_word_columns)
            ),
        )
        .selectExpr(
            "*",
            *(
                gram_hash_sql(k, n)
                for k, window_size in window_sizes.items()
                for n in range(window_size + 1)
            ),
        )
        .selectExpr(
            *texts.columns, "hashes", f"posexplode(array({positions})) AS (kind, at)"
        )
        .filter("at IS NOT NULL")
        .selectExpr("*", f"array({', '.join(map(str, [0, *window_sizes]))})[kind] AS k")
        .selectExpr(
            "*",
            f"IF(k = 0, {_PLACEHOLDER}, xxhash64(slice(hashes, at + 1, k))) AS fingerprint",
        )
    )


def _with_context(
    grams: DataFrame, context_size: int, keep: Sequence[str]
) -> DataFrame:
    """Replace `words` with a `context` array: the n-gram plus up to `context_size` words on each side.

    `lead` is the number of context words before the n-gram. A match never needs extending further, because
    the next window of a longer passage has a fingerprint too.
    """
    lead = f"least(at, {context_size})"
    context = (
        f"slice(words, at - {lead} + 1, IF(k = 0, 0, {lead} + k + {context_size}))"
    )
    return grams.selectExpr(
        *keep, "fingerprint", "at", "k", f"{lead} AS lead", f"{context} AS context"
    )


def _extend_anchors(anchors: DataFrame, gram_sizes: Mapping[int, int]) -> DataFrame:
    """Extend each n-gram into every candidate `passage`, adding `leftwards` words before it and the rest after.

    `gram_sizes` maps each required passage length to its n-gram size.
    """
    extensions = (
        f"struct({k}, {length}, {left})"
        for length, k in gram_sizes.items()
        for left in range(length - k + 1)
    )
    return (
        anchors.selectExpr(
            "*", f"inline(array({', '.join(extensions)})) AS (for_k, length, leftwards)"
        )
        .filter("k = for_k AND lead - leftwards BETWEEN 0 AND size(context) - length")
        .selectExpr(
            "* EXCEPT (for_k, length, lead, context)",
            "array_join(slice(context, lead - leftwards + 1, length), ' ') AS passage",
            "struct(at - leftwards AS start, at - leftwards + length AS end) AS span",
        )
    )


def _build_passage_index(passages: DataFrame) -> tuple[MeasuredFrame, MeasuredFrame]:
    """Return the distinct benchmark passages with their `owners` digest, and a digest-to-`item_ids` lookup table.

    A preamble shared by many items therefore has one row per passage, and its item list is stored only once.
    """
    items_by_passage = checkpoint(
        passages.groupBy(*_PASSAGE_KEY)
        .agg(*exprs("sort_array(collect_set(item_id)) AS item_ids"))
        .selectExpr("*", "unhex(sha2(to_json(item_ids), 256)) AS owners")
    )
    return checkpoint_with_stats(
        items_by_passage.drop("item_ids")
    ), checkpoint_with_stats(items_by_passage.select("owners", "item_ids").distinct())


def _merge_document_spans(documents: DataFrame, quotes: DataFrame) -> DataFrame:
    """Collect and merge each document's spans.

    The collected spans are bounded by the document's word count, and the item ids by the benchmark size.
    """
    item_ids = "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
    aggregated = (
        documents.unionByName(quotes, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(*exprs("flatten(collect_list(found)) AS found", item_ids))
    )
    matched_positions = "sort_array(array_distinct(flatten(transform(found, span -> sequence(span.start, span.end - 1)))))"
    span_starts = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    span_ends = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    return with_columns_evaluated_once(
        aggregated, {"hit": matched_positions}
    ).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        f"zip_with({span_starts}, {span_ends}, (first, last) -> struct(first AS start, last + 1 AS end)) AS spans",
        "item_ids",
    )
