"""Tests for CSV record parsing, control totals and staged exports. All files and their defects are synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from fundwright.errors import DataQualityError, SourceError
from fundwright.operators.cleaning import clean_nav
from fundwright.plans.cleaning.queries import nav_clean
from fundwright.sources import csv_files, csv_records
from fundwright.sources.csv_export import csv_export, write_csv
from fundwright.sources.csv_records import ControlTotals, read_header
from fundwright.sources.exports import current_tables, replaced_tables
from fundwright.sources.filesystem import FileSystem
from fundwright.sources.raw import RawSources
from fundwright.sources.schemas import EXTRACTS
from tests.helpers import LARGE_DATA_SETTINGS, SimulatedCrash, day, rows, stop

PRICES_CSV = (
    "amfi_code,date,nav\n"
    "7,2024-01-01,10\r\n"
    "7,2024-01-03,1\r8.5\n"
    "   \n"
    "\n"
    '7,2024-01-04,"11\n'
    "7,2024-01-05,99\n"
    '"\n'
    '7,2024-01-06,"1"2\n'
    '7,2024-01-07,5" nav\n'
    "7,2024-01-01,10\n"
    '"7","2024-01-08","12.5"'
)


def session_with_split_size(spark, split_bytes: int, **settings: str):
    session = spark.newSession()
    for key, value in {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        **settings,
    }.items():
        session.conf.set(key, value)
    return session


def read(spark, path: Path, **options) -> tuple[list[tuple], ControlTotals]:
    table = csv_files.read_csv_text(
        spark, str(path), read_header(spark, str(path)), numbered=True, **options
    )
    sorted_rows = sorted(table.rows.collect(), key=lambda row: row.ingest_seq)
    assert [row.ingest_seq for row in sorted_rows] == list(
        range(1, table.census.records + 1)
    )
    return [row[:-1] for row in sorted_rows], table.census


def parse_csv_sequentially(content: str, num_columns: int) -> list[tuple]:
    """Parse CSV one character at a time as a reference implementation. Malformed records are returned as raw text."""
    records = []
    fields = []
    field = None
    state = "start"
    start = 0
    for pos, char in enumerate(content + "\n"):
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"' and state in ("start", "closed"):
            state, field = "quoted", "" if state == "start" else field + char
        elif char in ",\n":
            fields.append(SimulatedCrash if state == "junk" else field)
            field, state = None, "start"
            if char == "\n":
                if raw_record := content[start:pos].rstrip("\r"):
                    records.append(
                        tuple(fields)
                        if len(fields) == num_columns and SimulatedCrash not in fields
                        else raw_record
                    )
                fields, start = [], pos + 1
        elif char != "\r" or content[pos:].lstrip("\r")[:1] not in "\n":
            state = "junk" if state in ("closed", "junk") else "bare"
            field = (field or "") + char
    return (
        [*records, content[start:].removesuffix("\n").rstrip("\r")]
        if state == "quoted"
        else records
    )


@pytest.mark.parametrize(
    ("split", "settings"), [(23, {}), (150, LARGE_DATA_SETTINGS), (1 << 20, {})]
)
def test_reader_matches_sequential_parser_on_random_files(
    spark, tmp_path, split, settings
):
    rng, expected = random.Random(split), []
    tokens = [
        "a",
        "é",
        " ",
        ",",
        ",",
        ",",
        '"',
        ',"',
        '",',
        '""',
        "\n",
        "\n",
        "\r",
        "\r\n",
    ]
    tokens += ['\n"x\n\ny",,"z"\n', "\n1,2,3\n"]
    for part in range(6):
        content = "p,q,r\n" + "".join(rng.choices(tokens, k=200))
        (tmp_path / f"part-{part}.csv").write_bytes(content.encode())
        expected += parse_csv_sequentially(content, 3)[1:]
    actual, control_totals = read(
        session_with_split_size(spark, split, **settings), tmp_path
    )
    assert [row[3] or row[:3] for row in actual] == expected
    assert control_totals.continuation_lines > 50


def test_file_with_multiline_records_is_read_in_parallel(spark, tmp_path):
    values = [
        (str(n), f'"{n}",\r\n' * (n % 4), "\n1,2,3" * 400 * (n == 150))
        for n in range(300)
    ]
    content = io.StringIO()
    csv.writer(content, quoting=csv.QUOTE_ALL).writerows(
        [("id", "two\nlines", "long"), *values]
    )
    (tmp_path / "t.csv").write_bytes(content.getvalue().encode("utf-8-sig"))
    session = session_with_split_size(spark, 500)
    table = csv_files.read_csv_text(
        session, f"{tmp_path}/t.csv", read_header(session, f"{tmp_path}/t.csv")
    )
    assert table.rows.columns[:3] == ["id", "two\nlines", "long"]
    assert rows(table.rows) == sorted((*row, None) for row in values)
    assert table.rows.selectExpr("spark_partition_id()").distinct().count() > 10


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ('a,b\r1,2\r3,"x\ry"\r', [("1", "2", None), ("3", "x\ry", None)]),
        ("a,b\r\r\n1,2\r\r\n", [("1", "2", None)]),
        ("\n\r\na,b\n1,\na,b\n", [("1", None, None), ("a", "b", None)]),
        ('a,b\n1,"open\n2,3\n', [("1", "", '1,"open\n2,3')]),
    ],
)
def test_handles_line_endings_leading_blank_lines_repeated_headers_and_unclosed_quotes(
    spark, tmp_path, content, expected
):
    (tmp_path / "t.csv").write_bytes(content.encode())
    assert read(session_with_split_size(spark, 4), tmp_path / "t.csv")[0] == expected


COMPRESSORS = {
    "": bytes,
    ".gz": gzip.compress,
    ".bz2": lambda content: bz2.compress(content, 1),
}


def build_large_csv(count: int) -> tuple[list[tuple], bytes]:
    rng, content = random.Random(count), io.StringIO()
    values = [
        (str(n), f'"{rng.randbytes(12).hex()}",\n' * (n % 4) + ".")
        for n in range(count)
    ]
    csv.writer(content).writerows([("id", "note"), *values])
    return [(*row, None) for row in values], content.getvalue().encode()


@pytest.mark.parametrize("ending", [".gz", ".bz2"])
def test_compressed_file_preserves_row_order_and_is_parsed_in_parallel(
    spark, tmp_path, monkeypatch, ending
):
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 101)
    expected, content = build_large_csv(12_000)
    session = session_with_split_size(spark, 20_000)
    path = tmp_path / f"t.csv{ending}"
    path.write_bytes(COMPRESSORS[ending](content))
    actual, control_totals = read(session, path)
    assert actual == expected
    assert (control_totals.bytes, control_totals.lines) == (
        path.stat().st_size,
        content.count(b"\n"),
    )
    parsed_df = csv_files.read_csv_text(
        session, str(path), read_header(session, str(path))
    ).rows
    assert parsed_df.selectExpr("spark_partition_id()").distinct().count() > 3


@pytest.mark.parametrize("endings", [("", ".gz", ".bz2"), (".gz", ".bz2", "")])
def test_plain_and_compressed_part_files_are_read_as_one_table(
    spark, tmp_path, endings
):
    for part, ending in enumerate(endings):
        (tmp_path / f"{part}.csv{ending}").write_bytes(
            COMPRESSORS[ending](f"a,b\n{part},x\n{part},y".encode())
        )
    assert read(spark, tmp_path, same_headers=True)[0] == [
        (part, value, None) for part in "012" for value in "xy"
    ]


@pytest.mark.parametrize("ending", [".gz", ".bz2"])
@pytest.mark.parametrize("lost", [6, 30_000])
def test_truncated_compressed_file_raises(spark, tmp_path, ending, lost):
    path = tmp_path / f"t.csv{ending}"
    path.write_bytes(COMPRESSORS[ending](build_large_csv(12_000)[1])[:-lost])
    with pytest.raises(Exception, match=path.name):
        read(spark, path)


def test_non_utf8_records_are_quarantined_losslessly(spark, tmp_path):
    valid_record = "7,2024-01-01,10,Café".encode()
    non_utf8_records = [b"7,2024-01-02,11,Caf\xe9", b'7,2024-01-03,12,"\xf0\n\xa3"']
    (tmp_path / "raw").mkdir()
    content = b"\n".join([b"amfi_code,date,nav,desk", valid_record, *non_utf8_records])
    (tmp_path / "raw" / "02_nav_history.csv.gz").write_bytes(gzip.compress(content))
    assert rows(nav_clean(spark, f"{tmp_path}/raw", str(tmp_path))) == [
        (7, day(1), 10, 1)
    ]
    quarantined = rows(
        spark.read.parquet(f"{tmp_path}/quarantine/nav_history"),
        "reject_reason",
        "raw_record",
    )
    assert quarantined == [
        ("malformed_row:record", record.decode("latin-1"))
        for record in non_utf8_records
    ]


@pytest.mark.parametrize("encoding", ["utf-16", "utf-32"])
def test_utf16_and_utf32_files_are_rejected(spark, tmp_path, encoding):
    (tmp_path / "t.csv").write_text("a,b\n1,2\n", encoding)
    with pytest.raises(SourceError, match="t.csv is UTF-16 or UTF-32"):
        read(spark, tmp_path)


def test_oversized_unclosed_quotes_and_mismatched_headers_are_rejected(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "0.csv").write_text("a,b\n1,2\n")
    (tmp_path / "1.csv").write_text('"a","b"\n3,"4\n' + "5,6\n" * 30)
    assert len(read(spark, tmp_path, same_headers=True)[0]) == 2
    (tmp_path / "2.csv").write_text("b,a\n")
    with pytest.raises(SourceError, match="other columns.*2.csv"):
        read(spark, tmp_path, same_headers=True)
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    with pytest.raises(DataQualityError, match='not closed.*1.csv.*3,"4'):
        read(spark, tmp_path)


@pytest.fixture
def extracts(tmp_path) -> str:
    (tmp_path / "raw").mkdir()
    for name, dataset in EXTRACTS.items():
        content = (
            PRICES_CSV if name == "nav_history" else ",".join(dataset.types) + "\n"
        )
        (tmp_path / "raw" / csv_files.numbered_file_name(name)).write_bytes(
            content.encode()
        )
    return str(tmp_path / "raw")


def test_parsed_once_does_not_reread_source_files(spark, tmp_path):
    path = tmp_path / "nav_history.csv"
    path.write_text(
        'ingest_seq,amfi_code,date,nav,"a desk, (b)"\n1,7,2024-01-01,10,""\n2,x,,11,\n3,7\n'
    )
    sources = RawSources(spark, str(tmp_path))
    expected = rows(sources["nav_history"])
    with sources.parsed_once() as parsed:
        path.write_text("")
        assert rows(parsed["nav_history"]) == expected
        assert parsed.census["nav_history"].records == 3
        temp_files = parsed["nav_history"].inputFiles()
    assert temp_files and not any(
        map(FileSystem(spark, temp_files[0]).exists, temp_files)
    )


def test_byte_reconciliation_detects_line_dropped_by_scan(spark, extracts, monkeypatch):
    original_text = DataFrameReader.text
    monkeypatch.setattr(
        DataFrameReader,
        "text",
        lambda *args, **kwargs: original_text(*args, **kwargs).filter(
            "value NOT LIKE '%nav'"
        ),
    )
    with pytest.raises(DataQualityError, match="don't add up to its size"):
        nav_clean(spark, extracts)


def count_exported_rows(spark, folder: Path) -> dict[str, int]:
    tables = current_tables(spark, str(folder))
    return {
        name: csv_files.read_csv(spark, path, "id BIGINT").count()
        for name, path in tables.items()
    }


def export_two_tables(spark, folder: Path, num_rows: int) -> None:
    with csv_export(spark, str(folder)) as export:
        for name in ("a.csv", "b.csv"):
            export.write(spark.range(num_rows), name)


def test_failed_export_preserves_previous_table(spark, tmp_path):
    path = write_csv(spark.range(3), str(tmp_path), "a.csv")
    with pytest.raises(Exception, match="disk full"):
        write_csv(
            spark.range(50).selectExpr(
                "IF(id = 40, raise_error('disk full'), id) AS id"
            ),
            str(tmp_path),
            "a.csv",
        )
    assert rows(csv_files.read_csv(spark, path, "id BIGINT")) == [(0,), (1,), (2,)]


def test_export_can_overwrite_its_source_table(spark, tmp_path):
    path = write_csv(spark.range(3), str(tmp_path), "a.csv")
    write_csv(
        csv_files.read_csv(spark, path, "id BIGINT").filter("id > 0"),
        str(tmp_path),
        "a.csv",
    )
    (previous_path,) = replaced_tables(spark, str(tmp_path))
    assert [
        csv_files.read_csv(spark, table, "id BIGINT").count()
        for table in (previous_path, path)
    ] == [3, 2]


@pytest.mark.parametrize("renames", range(5))
def test_export_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, monkeypatch, renames
):
    export_two_tables(spark, tmp_path, 1)
    side_effects = iter([FileSystem.rename] * renames + [stop])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "rename", lambda *args: next(side_effects)(*args))
        export_two_tables(spark, tmp_path, 2)
    assert count_exported_rows(spark, tmp_path) == dict.fromkeys(
        ["a.csv", "b.csv"], 2 if renames else 1
    )
    export_two_tables(spark, tmp_path, 3)
    assert count_exported_rows(spark, tmp_path) == {"a.csv": 3, "b.csv": 3}
    assert current_tables(spark, str(tmp_path)) == {
        name: f"{tmp_path}/{name}" for name in ("a.csv", "b.csv")
    }
