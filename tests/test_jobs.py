"""Tests for job outputs and for job behaviour on reruns, interruptions and invalid input."""

from __future__ import annotations

import csv
import shutil
from pathlib import Path

import pytest

from fundwright.__main__ import main
from fundwright.errors import SourceError
from fundwright.jobs import dashboard, feed
from fundwright.sources.raw import land_as_csv
from tests.helpers import frame, raw, rows, stop
from tests.sample_data import payload, quote, api_response, scheme, write_parquet


def csv_records(table_dir: Path) -> list[dict[str, str]]:
    records = []
    for part_file in sorted(table_dir.glob("*.csv")):
        with part_file.open(newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.fixture(scope="module")
def awkward_csv(spark, awkward_dir, tmp_path_factory) -> str:
    csv_dir = str(tmp_path_factory.mktemp("awkward-csv"))
    land_as_csv(spark, awkward_dir, csv_dir)
    return csv_dir


@pytest.mark.parametrize("job", [dashboard.export_dashboard])
def test_missing_source_raises_before_writing_output(spark, tidy_dir, tmp_path, job):
    source_dir = shutil.copytree(
        tidy_dir, tmp_path / "raw", ignore=shutil.ignore_patterns("nav_history*")
    )
    with pytest.raises(SourceError, match="nav_history"):
        job(spark, str(source_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rerun_overwrites_only_partitions_with_new_extracts(spark, tmp_path, caplog):
    def feed_frame(*responses):
        return raw(spark, "nav_feed", responses)

    def valid_response(fetch_id, code, *navs, **kwargs):
        return api_response(
            fetch_id,
            code,
            payload(code, [quote("01-01-2024", nav) for nav in navs]),
            **kwargs,
        )

    feed.write_extracts(
        spark,
        feed_frame(
            valid_response(1, 1, "1", "2"),
            valid_response(2, 2, "", None),
            valid_response(3, 3, "3"),
        ),
        str(tmp_path),
    )
    feed.write_extracts(
        spark,
        feed_frame(valid_response(4, 1, "9", name="Other"), api_response(5, 2, "oops")),
        str(tmp_path),
    )
    assert rows(
        feed.read_extracts(spark, str(tmp_path)), "scheme_code", "record_no", "nav"
    ) == [
        (1, 1, "9"),
        (2, 1, ""),
        (2, 2, None),
        (3, 1, "3"),
    ]
    assert [
        len(list(partition.glob("*.csv")))
        for partition in (tmp_path / "extracts").glob("scheme=*")
    ] == [1, 1, 1]
    quarantined = spark.read.parquet(str(tmp_path / "quarantine/responses"))
    assert rows(quarantined, "payload", "reject_reason") == [("oops", "not_object")]
    assert "Returned names differ" in caplog.text


def test_cli_prints_result_or_error_message(spark, tidy_dir, capsys):
    main(["recommend", tidy_dir, " moderate"])
    assert "Scheme 106" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["recommend", tidy_dir, "reckless"])
    assert "Unknown risk appetite 'reckless'" in capsys.readouterr().err
