import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import builders as make
from tests.support.builders import EAST_POINT, WEST_POINT, to_multiset, change, request
from wardmark import commands
from wardmark.cli import main
from wardmark.plans.exports import DAILY_COUNTS_FILE
from wardmark.sources import schemas
from wardmark.streaming import arrivals, changes, episodes, freshness

TABLES = {
    "service_requests": [
        request("recent", WEST_POINT, "2025-01-18 09:00", "2025-01-18 10:00", bbl="1"),
        request("old", EAST_POINT, closed="2020-03-05"),
    ],
    "request_changes": [change(1, "old", op="D"), change(2, "recent", WEST_POINT)],
    "district_tags": [("orphan", "CD", "101")],
    "staged_tags": [("recent", "CD", "101", 1, make.at("2025-01-19"))],
    "layer_cd": [
        (float(geoid), None, None, "EPSG:4326", rings)
        for _, geoid, rings in make.SAMPLE_DISTRICTS[:2]
    ],
}


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a function that runs a CLI command against a small dataset."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        pq.write_table(
            make.arrow_table(schema, TABLES.get(name, [])), folder / "part.parquet"
        )
    return lambda *args: main(
        [*args, "--data", str(tmp_path), "--warehouse", warehouse.folder]
    )


@pytest.fixture
def database_url(monkeypatch):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    monkeypatch.setenv(commands.JDBC_URL, url)
    return url


def test_warehouse_lifecycle_end_to_end(spark, warehouse, run, tmp_path, capsys):
    def read_stored_ids():
        return sorted(row.sr_number for row in warehouse.membership().read().collect())

    run("import-membership")
    run("backfill", "2020-01", "2020-12")
    run("refresh", "--as-of", "2025-01-20 12:00")
    assert read_stored_ids() == ["old", "orphan", "recent"]
    run("apply-changes")
    run("clean")
    assert read_stored_ids() == ["recent"]

    run("audit", "--as-of", "2025-01-20 12:00")
    assert "post_join_sr_count" in capsys.readouterr().out
    main(["export-membership", str(tmp_path / "out"), "--warehouse", warehouse.folder])
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [("recent", "CD", "101")]
    )


def test_query_reads_live_membership_table(spark, run, tmp_path):
    run("replay")
    run("query", "untagged_not_in", "--out", str(tmp_path / "out"))
    assert [
        row.sr_number for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ] == ["old"]


def test_replay_and_repair_commands_add_missing_tags(warehouse, run, tmp_path):
    (tmp_path / "fix.csv").write_text("SR_NUMBER,LAT,LON\nby hand,0.5,0.5\n")
    for expected_count, args in enumerate(
        [["replay"], ["repair", str(tmp_path / "fix.csv")], ["repair-untagged"]],
        start=1,
    ):
        run(*args)
        assert warehouse.membership().read().count() == expected_count


@pytest.mark.parametrize(
    ("job", "table", "read"),
    [
        ("tags", "service_requests", arrivals.read_arrival_tags),
        ("counts", "service_requests", arrivals.read_arrival_counts),
        ("freshness", "service_requests", freshness.read_sliding_freshness),
        ("episodes", "service_requests", episodes.read_lot_episodes),
        ("membership", "request_changes", changes.read_live_membership),
        ("backlog", "request_changes", changes.read_live_backlog),
    ],
)
def test_streaming_job_processes_available_data_and_terminates(
    warehouse, run, tmp_path, override, job, table, read
):
    override("spark.sql.shuffle.partitions", 2)
    run("replay")
    run("watch", job, str(tmp_path / f"{table}.parquet"))
    assert not read(warehouse).isEmpty()


def test_watch_staging_reads_two_source_folders(warehouse, run, tmp_path, override):
    override("spark.sql.shuffle.partitions", 2)
    folders = [
        str(tmp_path / f"{table}.parquet")
        for table in ("service_requests", "staged_tags")
    ]
    main(
        [
            "watch-staging",
            *folders,
            "2020-01-01",
            "--warehouse",
            warehouse.folder,
            "--as-of",
            "2025-01-21",
        ]
    )
    assert [
        row.sr_number for row in freshness.read_overdue_requests(warehouse).collect()
    ] == ["old"]


def test_query_uses_as_of_argument(spark, run, tmp_path):
    main(
        [
            "query",
            "count_day_source",
            "--data",
            str(tmp_path),
            "--as-of",
            "2025-01-20",
            "--out",
            str(tmp_path / "n"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "n")).collect() == [(1,)]


@pytest.mark.parametrize(
    "words", [["--year", "2024"], ["--month", "3"], ["--merge-into", "tags"]]
)
def test_refresh_fails_fast_on_missing_setting(warehouse, run, words, monkeypatch):
    monkeypatch.delenv(commands.JDBC_URL, raising=False)
    with pytest.raises(SystemExit):
        run("refresh", *words)
    assert not warehouse.membership().read().inputFiles()


def test_refresh_requires_warehouse_path():
    with pytest.raises(SystemExit):
        main(["refresh", "--data", "somewhere"])
