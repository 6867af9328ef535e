"""Split CSV files into records and fields, with many tasks per file and results independent of split size.

All files follow the same grammar:

- A record ends at a line feed outside quotes, and carriage returns just before it are dropped. Any other
  carriage return is data, unless the header ends in one, in which case it is the table's line separator.
- A quote opens a quoted field only as the field's first character, and is escaped by doubling. A quoted
  field that is never closed, or continues after its closing quote, makes its record malformed.
- Empty lines are skipped, but a line of spaces is a record. The first record of each file is its header.
- Text is UTF-8, and a record with invalid bytes is malformed. Files may be compressed with gzip or bzip2.

Spark splits a file at any line boundary, so a task can't know whether its split starts inside quotes. Each
split is therefore evaluated for both initial states, and the transitions are composed from the start of the file.
"""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from fundwright.errors import MAX_EXAMPLES, DataQualityError, SourceError, fail_on_rows
from fundwright.functions.sql import exprs, text, string_literals
from fundwright.operators.frames import pin_partitions, with_columns_evaluated_once
from fundwright.operators.joins import lookup
from fundwright.runtime import (
    broadcast_bytes,
    checkpoint,
    checkpoint_with_stats,
    parallelism,
)
from fundwright.sources.filesystem import COMPRESSED_EXTENSIONS, FileSystem

# An unclosed quote would pull the rest of its file into one row, so the read fails above this size.
MAX_RECORD_BYTES = 16 << 20
# Lines from compressed files are repartitioned in blocks of this many lines.
LINES_PER_BLOCK = 1 << 16
# That repartition is skipped for tables whose gzip part files are at most this size.
MAX_GZIP_PART_BYTES = 64 << 20

# A bzip2 stream ends with these 48 bits, a 32-bit checksum and up to seven bits of padding.
_BZIP2_END_MARKER = 0x177245385090

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = text(
    rf'^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
# Matched against the record plus a trailing comma. A field with invalid quoting is captured as a lone quote.
FIELD_PATTERN = f'("{_QUOTED_CONTENT_PATTERN}"(?=,)|"|[^,]*+)[^,]*+,'
_HEADER_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+[^,\r\n]*+'
_HEADER_PATTERN = re.compile(
    rf"[\r\n]*+(?P<record>{_HEADER_FIELD_PATTERN}(?:,{_HEADER_FIELD_PATTERN})*+)(?P<end>\r*+\n?)"
)

# Check the suffix first, because Spark's `trim` scans the whole string even if there is nothing to remove.
_STRIP_TRAILING_CR = r"IF(endswith({0}, '\r'), trim(TRAILING '\r' FROM {0}), {0})"
_IS_COMPRESSED = (
    "("
    + " OR ".join(
        f"endswith(file, '{extension}')" for extension in COMPRESSED_EXTENSIONS
    )
    + ")"
)
_IS_NON_EMPTY_LINE = _STRIP_TRAILING_CR.format("line") + " <> ''"
_COUNT_AGGREGATES = (
    "sum(lines) AS lines",
    "sum(filled) AS filled",
    "sum(seen) AS seen",
    "max(file_size) AS file_size",
)


@dataclass(frozen=True)
class Header:
    """A table's raw header record, its line separator, and whether its file is compressed."""

    record: str = ""
    line_end: str = "\n"
    compressed: bool = False

    @property
    def names(self) -> list[str]:
        """The column names, including duplicates. Empty if the table is an empty file."""
        fields = (
            re.findall(f"({_HEADER_FIELD_PATTERN}),", self.record + ",")
            if self.record
            else []
        )
        return [
            (
                name[1:-1].replace('""', '"')
                if re.fullmatch(f'"{_QUOTED_CONTENT_PATTERN}"', name)
                else name
            )
            for name in fields
        ]


@dataclass(frozen=True)
class ControlTotals:
    """File, on-disk byte and line counts for a table, computed without parsing any fields."""

    files: int = 0
    bytes: int = 0
    lines: int = 0
    header_lines: int = 0
    empty_lines: int = 0
    continuation_lines: int = 0

    @property
    def records(self) -> int:
        """The number of lines that start a data record."""
        return (
            self.lines - self.header_lines - self.empty_lines - self.continuation_lines
        )

    def reconcile(self, table: str, rows: int) -> None:
        """Raise `DataQualityError` if the parsed row count `rows` differs from the source record count."""
        if rows != self.records:
            raise DataQualityError(
                f"The files of {table} hold {self.records} records, but {rows} are accounted for"
            )


@dataclass(frozen=True)
class RowsWithTotals:
    """The `rows` read from a CSV table and the control totals (`census`) they must reconcile with."""

    rows: DataFrame
    census: ControlTotals


def read_header(spark: SparkSession, path: str) -> Header:
    """Read the header of the file at `path` or, for a directory, of its first file that contains a record."""
    fs = FileSystem(spark, path)
    for file_path in fs.data_files(path):
        for read_size in (1 << 16, MAX_RECORD_BYTES):
            head_bytes = fs.read_bytes(file_path, read_size)
            if head_bytes.startswith(
                (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE, codecs.BOM_UTF32_BE)
            ):
                raise SourceError(
                    f"{file_path} is UTF-16 or UTF-32, but has to be UTF-8"
                )
            decoded = head_bytes.decode("utf-8-sig", "replace")
            match = _HEADER_PATTERN.match(decoded)
            if match.end() < len(decoded) or len(head_bytes) < read_size:
                break
        if match["record"]:
            return Header(
                match["record"],
                match["end"][-1:] or "\n",
                file_path.endswith(COMPRESSED_EXTENSIONS),
            )
    return Header()


def split_fields(record: str) -> str:
    """Build a SQL expression that splits `record` into raw fields, for use with `unquote_field`."""
    regex_split = f"regexp_extract_all(concat({record}, ','), {text(FIELD_PATTERN)})"
    return f"""IF(contains({record}, '"'), {regex_split}, split({record}, ','))"""


def unquote_field(field: str) -> str:
    """Build a SQL expression that unquotes a raw field. An empty field is null, whereas `""` is the empty string."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN startswith({field}, '"') THEN {unquoted} WHEN {field} <> '' THEN {field} END"""


def read_records(
    spark: SparkSession, path: str, header: Header, *, ordered: bool, same_headers: bool
) -> RowsWithTotals:
    """Read the raw text of each data record at `path` into a `record` column.

    `ordered` adds the record's `file`, the `block` where its split starts, and an `id` that is consecutive
    within that split. `same_headers` rejects part files whose columns differ from `header`.

    The first pass counts lines. If every record is a single line, nothing is copied or shuffled. Otherwise a
    second pass assembles the multiline records, and only those are materialized. Tables that are slow to
    decompress are the exception: all their lines are checkpointed so that they are decompressed only once.
    """
    fs = FileSystem(spark, path)
    _require_complete_bzip2(fs, path)
    lines_df = spark.read.text(path, lineSep=header.line_end).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "_metadata.file_size",
        "value AS line",
    )
    indexed_df = lines_df.selectExpr("*", "monotonically_increasing_id() AS id")
    read_in_place = not header.compressed or _has_small_gzip_parts(fs, path)
    indexed_df = (
        pin_partitions(indexed_df)
        if read_in_place
        else checkpoint(_split_gzip_into_blocks(indexed_df))
    )
    runs = checkpoint(_summarize_line_chunks(indexed_df, header))
    if read_in_place and (control_totals := _control_totals_if_single_line(runs)):
        records_df = lines_df.selectExpr(
            "file", "block", f"{_STRIP_TRAILING_CR.format('line')} AS record"
        )
        records_df = records_df.filter(f"record NOT IN ('', {text(header.record)})")
        id_expr = "monotonically_increasing_id()"
    else:
        records_df, control_totals = _assemble_records(
            indexed_df, runs, header, same_headers
        )
        records_df = (
            records_df.repartition(parallelism(spark), "file", "block")
            if ordered
            else records_df
        )
        id_expr = "row_number() OVER (PARTITION BY file, block ORDER BY first_line)"
    position_columns = ["file", "block", f"{id_expr} AS id"] if ordered else []
    return RowsWithTotals(
        records_df.selectExpr("record", *position_columns), control_totals
    )


def _require_complete_bzip2(fs: FileSystem, path: str) -> None:
    """Reject truncated bzip2 files. Spark reads block by block, so it would miss truncation at a block boundary."""
    for file_path in [path] if path.endswith(".bz2") else fs.matching(path, "*.bz2"):
        trailer = int.from_bytes(fs.last_bytes(file_path, 11))
        if all(
            (trailer >> 32 + padding) % 2**48 != _BZIP2_END_MARKER
            for padding in range(8)
        ):
            raise DataQualityError(f"{file_path} is cut off")


def _has_small_gzip_parts(fs: FileSystem, path: str) -> bool:
    if path.endswith(COMPRESSED_EXTENSIONS) or fs.matching(path, "*.bz2"):
        return False
    return fs.largest(path, "*.gz") <= MAX_GZIP_PART_BYTES


def _split_gzip_into_blocks(lines_df: DataFrame) -> DataFrame:
    """Repartition the lines of non-splittable gzip files into blocks that act as splits downstream."""
    block_expr = f"IF(endswith(file, '.gz'), id DIV {LINES_PER_BLOCK}, block) AS block"
    return lines_df.selectExpr("* EXCEPT (block)", block_expr).repartition(
        parallelism(lines_df.sparkSession), "file", "block"
    )


def _summarize_line_chunks(lines_df: DataFrame, header: Header) -> DataFrame:
    """Aggregate each 64-line chunk (`run`) of a split, so control totals and quote state need no further scan.

    `opening` and `closing` are bitmasks with one bit per line. The `opening` bit is set if the line ends inside
    quotes when it starts outside them, and the `closing` bit if it ends outside quotes when it starts inside them.
    """
    # A last quote that follows plain text can't open a field or be part of an escaped pair, so skip both regexes.
    tail_expr = """substring_index(line, '"', -2)"""
    line_flags = {
        "turns": f"""CASE WHEN NOT contains(line, '"') THEN 0
                          WHEN NOT startswith({tail_expr}, '"') AND NOT contains({tail_expr}, ',"') THEN 2
                          ELSE int(line RLIKE {_ENDS_IN_QUOTES_PATTERN})
                               + 2 * int(concat('"', line) NOT RLIKE {_ENDS_IN_QUOTES_PATTERN}) END""",
        "is_filled": _IS_NON_EMPTY_LINE,
        "is_header": f"{_STRIP_TRAILING_CR.format('line')} = {text(header.record)}",
    }
    return (
        with_columns_evaluated_once(lines_df, line_flags)
        .groupBy(*exprs("shiftright(id, 6) AS run", "file", "block"))
        .agg(
            *exprs(
                "count(*) AS lines",
                "count_if(is_filled) AS filled",
                "sum(octet_length(line) + 1L) AS seen",
                "max(file_size) AS file_size",
                "count_if(is_header) AS headers",
                "min(id) AS first_id",
                "max(id) AS last_id",
                "min(IF(is_filled, id, NULL)) AS first_filled",
                "min(IF(is_header, id, NULL)) AS first_header",
                "min(IF(turns > 1, id, NULL)) AS first_closing",
                "bit_or(shiftleft(bigint(turns & 1), int(id & 63))) AS opening",
                "bit_or(shiftleft(bigint(turns > 1), int(id & 63))) AS closing",
            )
        )
    )


def _reconcile_file_totals(
    file_stats_df: DataFrame, *extra_aggregates: str
) -> dict[str, int]:
    """Total the per-file `_COUNT_AGGREGATES`, checking that the bytes read from each file match its size.

    The check allows for a byte order mark, which belongs to no line, and a missing final line separator.
    Compressed files are exempt because their size isn't comparable; their checksums and end markers verify them.
    """
    totals_df = file_stats_df.selectExpr(
        "count(*) AS files",
        "coalesce(sum(file_size), 0) AS bytes",
        "coalesce(sum(lines), 0) AS lines",
        "count_if(filled > 0) AS header_lines",
        "coalesce(sum(lines - filled), 0) AS empty_lines",
        f"max(IF(file_size - seen IN (0, -1, 3, 2) OR {_IS_COMPRESSED}, NULL, file)) AS misread",
        *extra_aggregates,
    )
    totals = totals_df.collect()[0].asDict()
    if mismatched_file := totals.pop("misread"):
        raise DataQualityError(
            f"The lines read from {mismatched_file} don't add up to its size"
        )
    return totals


def _control_totals_if_single_line(runs: DataFrame) -> ControlTotals | None:
    """Return control totals if no line ends inside quotes and each file has the header on its first line only."""
    has_single_leading_header = (
        "sum(headers) = 1 AND min(first_header) = min(IF(block = 0, first_id, NULL))"
    )
    file_stats_df = runs.groupBy("file").agg(
        *exprs(
            *_COUNT_AGGREGATES,
            f"{has_single_leading_header} AND bit_or(opening) = 0 AS plain",
        )
    )
    totals = _reconcile_file_totals(
        file_stats_df, "count_if(plain IS NOT TRUE) AS others"
    )
    return None if totals.pop("others") else ControlTotals(**totals)


def _assemble_records(
    lines_df: DataFrame, runs: DataFrame, header: Header, same_headers: bool
) -> tuple[DataFrame, ControlTotals]:
    """Assemble lines into records, each with its `file`, `block` and `first_line` id, and compute control totals.

    Multiline records keep their original positions, unless they are too large to broadcast.
    """
    turns = checkpoint(_multiline_boundaries(runs))
    splits_df = checkpoint(_summarize_splits(runs, turns))
    tagged_df = lookup(
        lines_df,
        checkpoint_with_stats(_lines_to_assemble(turns, splits_df)),
        ["id"],
        spread_by=None,
        how="left",
    )
    fragments = checkpoint_with_stats(
        tagged_df.filter("first_line IS NOT NULL"),
        "count_if(id <> first_line) AS continuing",
        f"count_if(NOT {_IS_NON_EMPTY_LINE}) AS empty",
    )
    by_record = fragments.frame.groupBy("file", "first_line", "is_header")
    if fragments.bytes > MAX_RECORD_BYTES:
        preview_expr = "max(IF(id = first_line, left(line, 80), NULL)) AS start"
        sizes_df = by_record.agg(
            *exprs("sum(octet_length(line) + 1L) AS bytes", preview_expr)
        ).select("file", "start", "bytes")
        fail_on_rows(
            sizes_df.filter(f"bytes > {MAX_RECORD_BYTES}"),
            "A quote is not closed within the record limit",
        )

    concat_expr = f"array_join(sort_array(collect_list(struct(block, id, line))).line, {text(header.line_end)})"
    assembled_df = checkpoint(
        by_record.agg(
            *exprs(
                "min(block) AS block",
                f"{_STRIP_TRAILING_CR.format(concat_expr)} AS record",
            )
        )
    )
    totals = _reconcile_file_totals(
        splits_df.groupBy("file").agg(*exprs(*_COUNT_AGGREGATES))
    )
    totals["empty_lines"] -= fragments.figures["empty"]
    if same_headers and totals["files"] > 1:
        _require_matching_headers(assembled_df.filter("is_header"), header)
    control_totals = ControlTotals(
        **totals, continuation_lines=fragments.figures["continuing"]
    )
    multiline_df = assembled_df.filter("NOT is_header").drop("is_header")
    stripped_line = _STRIP_TRAILING_CR.format("line")
    is_single_line = f"first_line IS NULL AND {_IS_NON_EMPTY_LINE}"
    position_columns = ("file", "id AS first_line", "block")
    if fragments.bytes > broadcast_bytes(lines_df.sparkSession):
        return (
            tagged_df.filter(is_single_line)
            .selectExpr(*position_columns, f"{stripped_line} AS record")
            .unionByName(multiline_df),
            control_totals,
        )
    first_lines_df = tagged_df.filter(
        f"({is_single_line}) OR (id = first_line AND NOT is_header)"
    )
    joined_df = first_lines_df.join(
        broadcast(multiline_df.selectExpr("first_line AS id", "record")), "id", "left"
    )
    return (
        joined_df.selectExpr(
            *position_columns, f"coalesce(record, {stripped_line}) AS record"
        ),
        control_totals,
    )


def _compose_quote_transitions(transitions_df: DataFrame, window: str) -> DataFrame:
    """Compose each quote-state transition with all preceding ones in `window` (a prefix scan).

    A transition records whether it ends inside quotes when starting outside (`from_outside`) or inside them
    (`from_inside`). It therefore preserves the state, flips it or resets it to a constant, and the cumulative
    state is the value of the last reset with all later flips applied.
    """
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    return (
        transitions_df.selectExpr(
            "*",
            f"sum(int(from_outside AND NOT from_inside)) {running_window} % 2 = 1 AS flipped",
        )
        .selectExpr(
            "*",
            f"last(IF(from_outside = from_inside, from_inside <> flipped, NULL), true) {running_window} AS fixed",
        )
        .selectExpr(
            "* EXCEPT (from_outside, from_inside, flipped, fixed)",
            "coalesce(fixed, false) <> flipped AS from_outside",
            "coalesce(fixed, true) <> flipped AS from_inside",
        )
    )


def _multiline_boundaries(runs: DataFrame) -> DataFrame:
    """Find the lines that open (+1) or close (-1) a multiline record, for both initial quote states of a split."""
    # In a chunk with no opening line, the first closing line determines the state.
    candidate_ids = "IF(opening = 0, array(first_closing), sequence(first_id, last_id))"
    transitions_df = (
        runs.filter("opening <> 0 OR closing <> 0")
        .selectExpr("*", f"explode({candidate_ids}) AS id")
        .selectExpr(
            "file",
            "block",
            "id",
            "bit_get(opening, int(id & 63)) = 1 AS from_outside",
            "bit_get(closing, int(id & 63)) = 0 AS from_inside",
        )
    )
    split_window = "PARTITION BY file, block ORDER BY id"
    return (
        _compose_quote_transitions(transitions_df, split_window)
        .selectExpr(
            "file",
            "block",
            "id",
            f"int(from_outside) - int(lag(from_outside, 1, false) OVER ({split_window})) AS turn_outside",
            f"int(from_inside) - int(lag(from_inside, 1, true) OVER ({split_window})) AS turn_inside",
        )
        .filter("turn_outside <> 0 OR turn_inside <> 0")
    )


def _summarize_splits(runs: DataFrame, turns: DataFrame) -> DataFrame:
    """Return each split's counts, whether it `starts_inside` quotes, the line that `opened` them, and `header_id`."""
    id_aggregates = (
        "min(first_id) AS first_id",
        "max(last_id) AS last_id",
        "min(first_filled) AS first_filled",
    )
    transition_aggregates = (
        "sum(turn_outside) = 1 AS from_outside",
        "sum(turn_inside) = 0 AS from_inside",
        "max(IF(turn_outside = 1, id, NULL)) AS opener_outside",
        "max(IF(turn_inside = 1, id, NULL)) AS opener_inside",
        "min(IF(turn_inside = -1, id, NULL)) AS closer",
    )
    transitions_df = (
        runs.groupBy("file", "block")
        .agg(*exprs(*_COUNT_AGGREGATES, *id_aggregates))
        .join(
            turns.groupBy("file", "block").agg(*exprs(*transition_aggregates)),
            ["file", "block"],
            "left",
        )
        .fillna({"from_outside": False, "from_inside": True})
    )
    file_window = "PARTITION BY file ORDER BY block"
    opening_line_id = "IF(starts_inside, opener_inside, opener_outside)"
    return (
        _compose_quote_transitions(transitions_df, file_window)
        .selectExpr(
            "*", f"lag(from_outside, 1, false) OVER ({file_window}) AS starts_inside"
        )
        .selectExpr(
            "*",
            f"last({opening_line_id}, true) OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opened",
            f"first(first_filled, true) OVER ({file_window}) AS header_id",
        )
    )


def _lines_to_assemble(turns: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Map the `id` of every line in a header or multiline record to that record's `first_line`."""
    next_boundary_id = "lead(id) OVER (PARTITION BY file, block ORDER BY id)"
    opened_in_split_df = (
        turns.join(splits_df, ["file", "block"])
        .selectExpr("*", "IF(starts_inside, turn_inside, turn_outside) AS turn")
        .filter("turn <> 0")
        .selectExpr("*", f"coalesce({next_boundary_id}, last_id) AS until")
        .filter("turn = 1")
        .selectExpr(
            "id AS first_line", "header_id", "explode(sequence(id, until)) AS id"
        )
    )
    carried_over_df = splits_df.filter("starts_inside").selectExpr(
        "opened", "header_id", "explode(sequence(first_id, coalesce(closer, last_id)))"
    )
    headers_df = splits_df.filter("header_id = first_filled").select(
        "header_id", "header_id", "header_id"
    )
    all_lines_df = opened_in_split_df.union(carried_over_df).union(headers_df)
    return all_lines_df.selectExpr(
        "id", "first_line", "first_line = header_id AS is_header"
    ).distinct()


def _require_matching_headers(headers_df: DataFrame, expected: Header) -> None:
    names_expr = f"transform({split_fields('record')}, field -> coalesce({unquote_field('field')}, ''))"
    mismatches = (
        headers_df.filter(f"{names_expr} <> array({string_literals(expected.names)})")
        .select("file", "record")
        .take(MAX_EXAMPLES)
    )
    if mismatches:
        raise SourceError(
            f"Part files have other columns than {expected.names}: {dict(mismatches)}"
        )
