"""Tests for CSV round trips, file order, versioned tables and scratch directories. Edge-case strings are synthetic."""

from __future__ import annotations

import math
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from fundwright import runtime
from fundwright.errors import SourceError
from fundwright.sources import csv_files
from fundwright.sources.csv_export import write_csv
from fundwright.sources.raw import RawSources, land_as_csv
from fundwright.sources.schemas import EXTRACTS, TEXT_PREFIX
from tests.compare import assert_tables_equal
from tests.helpers import day, frame, rows


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    cells = [
        None,
        "",
        " ",
        " padded\t",
        'a,"b"',
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "null",
        "निधि",
    ]
    cells += ["x\ny", "x\r\ny", "x\ry", "\n"]
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324]
    values = [
        (cell, n, numbers[n % 6], day(n) if n % 2 else None, cell)
        for n, cell in enumerate(cells)
    ]
    df = frame(
        spark,
        "lead STRING, id BIGINT, number DOUBLE, day DATE, tail STRING",
        [*values, (None,) * 5],
    )
    path = write_csv(df, str(tmp_path), "table.csv")
    assert_tables_equal(
        csv_files.read_csv(spark, path, df.schema).toArrow(), df.toArrow()
    )


def test_land_as_csv_is_lossless(spark, awkward_dir, tmp_path):
    land_as_csv(spark, awkward_dir, str(tmp_path))
    original = RawSources(spark, awkward_dir)
    landed = RawSources(spark, str(tmp_path))
    assert (tmp_path / "02_nav_history.csv").exists()
    for dataset in EXTRACTS:
        assert_tables_equal(
            landed[dataset].select(*EXTRACTS[dataset].types).toArrow(),
            original[dataset].toArrow(),
        )


def test_spreadsheet_export_is_read_in_file_order(spark, tmp_path):
    lines = [
        "nav,note,date,scheme_code",
        '10,"two\r\nlines",2024-01-01,7.0',
        "N.A.,,2024-01-02,x",
        "12,,2024-01-01,7",
    ]
    (tmp_path / "2-NAV_History.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    columns = *EXTRACTS["nav_history"].types, f"{TEXT_PREFIX}amfi_code"
    assert rows(RawSources(spark, str(tmp_path))["nav_history"], *columns) == [
        (1, 7, "2024-01-01", "10", "7.0"),
        (2, None, "2024-01-02", "N.A.", "x"),
        (3, 7, "2024-01-01", "12", "7"),
    ]


def test_row_order_is_preserved_across_part_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    nav_dir = tmp_path / "02_nav_history.csv"
    nav_dir.mkdir()
    for part, codes in enumerate([range(1, 20), range(20, 300), range(300, 400)]):
        (nav_dir / f"part-{part}.csv").write_text(
            "amfi_code,date,nav\n" + "".join(f"{n},2024-01-01,1\n" for n in codes)
        )
    df = RawSources(session, str(tmp_path))["nav_history"]
    assert rows(df, "ingest_seq", "amfi_code") == [(n, n) for n in range(1, 400)]


def test_missing_or_ambiguous_dataset_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="Dataset fund_master is missing"):
        RawSources(spark, str(tmp_path))["fund_master"]
    for name in ("01_fund_master.csv", "fund_master.csv"):
        (tmp_path / name).write_text("amfi_code\n")
    with pytest.raises(SourceError, match="more than one file for fund_master"):
        RawSources(spark, str(tmp_path))["fund_master"]


def test_scratch_folder_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with runtime.scratch_folder(spark, "test") as path:
        assert path.startswith(
            spark.conf.get(runtime.CHECKPOINT_DIR, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert Path(path).is_dir()
    assert not Path(path).exists()


def test_cluster_session_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_local_fallback_checkpoint_dir_is_removed_at_exit(monkeypatch):
    exit_hooks = []
    monkeypatch.setattr(
        runtime.atexit,
        "register",
        lambda *args, **kwargs: exit_hooks.append(partial(*args, **kwargs)),
    )
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda path: None,
    )
    checkpoint_dir = Path(
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
    )
    assert checkpoint_dir.is_dir()
    exit_hooks.pop()()
    assert not checkpoint_dir.exists()
