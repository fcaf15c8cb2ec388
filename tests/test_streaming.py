"""Streaming job tests. Restart tests fail a job after a write but before Spark commits the batch, forcing a replay."""

import time
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import builders as make
from tests.support.builders import (
    AS_OF,
    BORDER_POINT,
    EAST_POINT,
    WEST_POINT,
    at,
    to_multiset,
    change,
    request,
)
from tests.support.faults import fail_on_call
from wardmark import tuning
from wardmark.session import overridden
from wardmark.sinks.batch_log import BatchLog
from wardmark.sources import schemas
from wardmark.sources.streams import stream_table
from wardmark.streaming import arrivals, changes, episodes, freshness, repair_folder


class LandingZone:
    """Streaming source directory for one table, read as one micro-batch per file."""

    def __init__(self, spark, parent_dir, table):
        self.folder = parent_dir / table
        self.table = table
        self.folder.mkdir()
        self.stream = stream_table(spark, table, str(self.folder), files_per_batch=1)

    def land(self, *rows):
        pq.write_table(
            make.arrow_table(schemas.TABLE_SCHEMAS[self.table], rows),
            self.folder / f"{uuid.uuid4()}.parquet",
        )


@pytest.fixture(autouse=True)
def few_state_partitions(override):
    override("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def requests(spark, tmp_path):
    return LandingZone(spark, tmp_path, "service_requests")


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path, "request_changes")


def run_with_restart(start_query):
    with fail_on_call(BatchLog, "append", 1, after=True), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_tags_are_deduplicated_across_restarts(warehouse, requests, town_index):
    for batch in (
        [request("a", WEST_POINT)] * 2,
        [request("a", WEST_POINT), request("a", BORDER_POINT), request("blank")],
    ):
        requests.land(*batch)
        arrivals.stream_tag_requests(
            warehouse, requests.stream, town_index
        ).awaitTermination()
    assert to_multiset(arrivals.read_arrival_tags(warehouse)) == to_multiset(
        [("a", "CD", "101"), ("a", "CD", "102")]
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(warehouse.path("checkpoints/arrival_tags/offsets/0")).read_text()
    )


def test_daily_counts_include_late_rows_and_ignore_duplicates(
    warehouse, requests, town_index
):
    def start_query():
        return arrivals.stream_daily_district_counts(
            warehouse, requests.stream, town_index
        )

    requests.land(request("a", WEST_POINT, "2025-01-18"))
    start_query().awaitTermination()
    assert to_multiset(arrivals.read_arrival_counts(warehouse)) == to_multiset(
        [(date(2025, 1, 18), "CD", "101", 1)]
    )

    requests.land(
        *(request(sr_number, WEST_POINT, "2025-01-18 08:00") for sr_number in "ab"),
        request("late", EAST_POINT, "2001-01-01"),
    )
    run_with_restart(start_query)
    assert to_multiset(arrivals.read_arrival_counts(warehouse)) == to_multiset(
        [(date(2025, 1, 18), "CD", "101", 2), (date(2001, 1, 1), "CD", "102", 1)]
    )


def test_daily_counts_look_up_each_new_state_row_once(warehouse, requests, town_index):
    requests.land(
        *(request(sr_number, BORDER_POINT, "2025-01-18") for sr_number in "abc")
    )
    query = arrivals.stream_daily_district_counts(
        warehouse, requests.stream, town_index
    )
    query.awaitTermination()
    lookups = {
        op.operatorName: op.customMetrics["rocksdbGetCount"]
        for op in query.recentProgress[0].stateOperators
    }
    assert lookups == {"dedupe": 6, "stateStoreSave": 2}


def test_daily_counts_of_edge_case_rows_resume_from_state_written_with_row_tracking(
    spark, warehouse, requests, town_index
):
    def run_batch(*rows):
        requests.land(*rows)
        query = arrivals.stream_daily_district_counts(
            warehouse, requests.stream, town_index
        )
        query.awaitTermination()
        return query

    day = "2025-01-18"
    edge_cases = [
        *(
            request(sr_number, WEST_POINT, day)
            for sr_number in (None, None, "", "moved")
        ),
        request("undated", WEST_POINT),
    ]
    with overridden(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        assert sorted(
            op.numRowsTotal
            for op in run_batch(*edge_cases).recentProgress[0].stateOperators
        ) == [1, 3]
    requests.land()
    run_batch(
        *edge_cases, request("moved", BORDER_POINT, day), request("blank", None, day)
    )
    assert to_multiset(arrivals.read_arrival_counts(warehouse)) == to_multiset(
        [(date(2025, 1, 18), "CD", "101", 3), (date(2025, 1, 18), "CD", "102", 1)]
    )


def test_stale_change_does_not_overwrite_newer_update_or_delete(
    warehouse, feed, town_index
):
    def start_query():
        return changes.stream_upsert_membership(warehouse, feed.stream, town_index)

    feed.land(
        change(10, "a", WEST_POINT),
        change(11, "gone", op="D"),
        change(12, "b", BORDER_POINT),
        change(13, "lost", WEST_POINT),
    )
    start_query().awaitTermination()
    feed.land(
        change(1, "a", EAST_POINT),
        change(2, "gone", WEST_POINT),
        change(20, "b", EAST_POINT),
        change(21, "lost"),
    )
    run_with_restart(start_query)
    assert to_multiset(changes.read_live_membership(warehouse)) == to_multiset(
        [("a", "CD", "101", 10), ("b", "CD", "102", 20)]
    )


def test_backlog_reflects_only_latest_request_state(warehouse, feed, cd_index):
    def start_query():
        return changes.stream_open_backlog(warehouse, feed.stream, cd_index)

    feed.land(
        change(1, "a", WEST_POINT, created="2020-01-01"),
        change(2, "b", WEST_POINT, created="2024-01-01"),
        change(3, "c", EAST_POINT),
    )
    start_query().awaitTermination()
    assert to_multiset(changes.read_live_backlog(warehouse)) == to_multiset(
        [("101", 2, 0, at("2020-01-01")), ("102", 1, 0, None)]
    )

    feed.land(
        change(4, "a", WEST_POINT, created="2020-01-01", closed=AS_OF),
        change(5, "c", op="D"),
    )
    run_with_restart(start_query)
    assert to_multiset(changes.read_live_backlog(warehouse)) == to_multiset(
        [("101", 1, 1, at("2024-01-01"))]
    )


def test_sliding_windows_are_end_inclusive_and_count_replayed_batch_once(
    spark, warehouse, requests
):
    def start_query():
        tags_df = make.tags(
            spark,
            [
                ("a", "CD", "101"),
                ("a", "CD", "101"),
                ("a", "CD", None),
                ("a", "PD", "9"),
            ],
        )
        return freshness.stream_sliding_freshness(warehouse, requests.stream, tags_df)

    noon = at("2024-03-09 12:00")
    morning = at("2024-03-09 00:00:01")
    requests.land(request("a", created=noon), request("a"))
    start_query().awaitTermination()
    requests.land(request("a", created=morning))
    run_with_restart(start_query)
    window_ends = ["2024-03-09 12:00", "2024-03-10", "2024-03-10 12:00", "2024-03-11"]
    assert to_multiset(freshness.read_sliding_freshness(warehouse)) == to_multiset(
        (at(end), "101", 4, morning, noon) for end in window_ends
    )


def test_late_arriving_staging_record_clears_overdue_request(
    spark, warehouse, requests, tmp_path
):
    staged = LandingZone(spark, tmp_path, "staged_tags")
    closed_at = at("2025-01-10 06:00")

    def start_query():
        return freshness.stream_staging_delay(
            warehouse, requests.stream, staged.stream, at("2025-01-01"), AS_OF
        )

    def make_staged_row(sr_number, staged_at):
        return {"sr_number": sr_number, "staged_at": at(staged_at)}

    requests.land(
        request("a", closed=closed_at),
        request("b", closed=closed_at),
        request("not due", closed=AS_OF),
    )
    staged.land(
        make_staged_row("b", "2025-01-10 05:59"), make_staged_row("c", "2025-01-11")
    )
    start_query().awaitTermination()
    assert to_multiset(freshness.read_overdue_requests(warehouse)) == to_multiset(
        [("a", closed_at), ("b", closed_at)]
    )

    requests.land(request("c", closed=closed_at), request("a", closed=closed_at))
    staged.land(
        make_staged_row("a", "2025-01-12 06:00"),
        make_staged_row("b", "2025-01-12 06:00:01"),
        make_staged_row("c", "2025-01-12"),
    )
    run_with_restart(start_query)
    assert to_multiset(freshness.read_overdue_requests(warehouse)) == to_multiset(
        [("b", closed_at)]
    )
    assert to_multiset(freshness.read_staging_delays(warehouse)) == to_multiset(
        [
            ("a", closed_at, at("2025-01-12 06:00"), False),
            ("b", closed_at, None, True),
            ("c", closed_at, at("2025-01-11"), False),
        ]
    )


def test_late_request_merges_two_episodes(warehouse, requests):
    def start_query():
        return episodes.stream_lot_episodes(warehouse, requests.stream)

    first, middle, last, after_gap = (
        at(f"2025-01-10 {time}") for time in ("01:00", "07:00", "13:00", "19:00:01")
    )
    requests.land(
        *(
            request("a", created=created_at, bbl="1")
            for created_at in (first, last, after_gap)
        )
    )
    start_query().awaitTermination()
    assert episodes.read_lot_episodes(warehouse).count() == 3

    requests.land(request("b", created=middle, bbl="1"))
    run_with_restart(start_query)
    requests.land(request("no lot", created=middle))
    start_query().awaitTermination()
    assert to_multiset(episodes.read_lot_episodes(warehouse)) == to_multiset(
        [("1", first, last, 2), ("1", after_gap, after_gap, 1)]
    )


def test_greatest_file_name_takes_precedence_regardless_of_arrival_order(
    spark, warehouse, town_index, tmp_path
):
    repair_dir = tmp_path / "drop"
    repair_dir.mkdir()
    warehouse.membership().replace(
        make.tags(spark, [("a", "CD", "9"), ("a", "PD", "9")])
    )

    def start_query():
        return repair_folder.stream_repair_folder(
            warehouse, str(repair_dir), town_index
        )

    (repair_dir / "2.csv").write_text("SR_NUMBER,LAT,LON\na,0.5,1.5\n")
    start_query().awaitTermination()
    (repair_dir / "1.csv").write_text("LON,LAT,SR_NUMBER\n0.5,0.5,a\n0.5,0.5,b\n")
    (repair_dir / "3.csv").write_text("ID,LAT,LON\na,0.5,0.5\n")
    run_with_restart(start_query)

    assert to_multiset(
        repair_folder.get_repaired_membership_table(warehouse).read()
    ) == to_multiset(
        [
            ("a", "CD", "102", "2.csv"),
            ("b", "CD", "101", "1.csv"),
            ("a", "PD", "9", None),
        ]
    )
    quarantined_df = spark.read.parquet(warehouse.path(repair_folder.QUARANTINE_TABLE))
    assert to_multiset(quarantined_df.select("file_name", "verdict")) == to_multiset(
        [("3.csv", "bad_header")]
    )


def test_hidden_files_are_ingested_and_empty_files_quarantined_once(
    spark, warehouse, town_index, tmp_path
):
    repair_dir = tmp_path / "drop"
    repair_dir.mkdir()
    for name in ("_x.csv", ".x.csv"):
        (repair_dir / name).write_text(f"SR_NUMBER,LAT,LON\n{name},0.5,0.5\n")
        (repair_dir / "empty.csv").touch()
        repair_folder.stream_repair_folder(
            warehouse, str(repair_dir), town_index
        ).awaitTermination()
    merged_df = repair_folder.get_repaired_membership_table(warehouse).read()
    assert to_multiset(merged_df) == to_multiset(
        (name, "CD", "101", name) for name in ("_x.csv", ".x.csv")
    )
    quarantined_df = spark.read.parquet(warehouse.path(repair_folder.QUARANTINE_TABLE))
    assert to_multiset(quarantined_df.select("file_name", "verdict")) == to_multiset(
        [("empty.csv", "bad_header")]
    )


def test_closed_request_becomes_overdue_at_staging_deadline(
    spark, warehouse, requests, tmp_path
):
    staged = LandingZone(spark, tmp_path, "staged_tags")

    def start_query(as_of, trigger_interval=None):
        return freshness.stream_staging_delay(
            warehouse,
            requests.stream,
            staged.stream,
            at("2025-01-01"),
            as_of,
            trigger_interval,
        )

    def get_overdue_ids():
        return sorted(
            row.sr_number
            for row in freshness.read_overdue_requests(warehouse).collect()
        )

    requests.land(request("a", closed=AS_OF))
    for days, expected in ((0, []), (2, ["a"])):
        start_query(AS_OF + timedelta(days)).awaitTermination()
        assert get_overdue_ids() == expected

    requests.land(
        request(
            "b",
            closed=datetime.now() - freshness.STAGING_DEADLINE + timedelta(seconds=6),
        )
    )
    query = start_query(None, "1 second")
    timeout_at = time.monotonic() + 90
    try:
        while get_overdue_ids() != ["a", "b"]:
            assert time.monotonic() < timeout_at
    finally:
        query.stop()


@pytest.mark.parametrize("job", ["backlog", "episodes", "delays", "repairs"])
def test_small_batch_does_not_shuffle_or_rewrite_history(
    spark, spark_folder, warehouse, requests, feed, cd_index, tmp_path, override, job
):
    override(tuning.SMALL_INPUT_BYTES.setting, 0)
    override("spark.sql.autoBroadcastJoinThreshold", -1)
    staged = LandingZone(spark, tmp_path, "staged_tags")
    repair_dir = LandingZone(spark, tmp_path, "repair_files").folder
    start_query = {
        "backlog": lambda: changes.stream_open_backlog(
            warehouse, feed.stream, cd_index
        ),
        "episodes": lambda: episodes.stream_lot_episodes(warehouse, requests.stream),
        "delays": lambda: freshness.stream_staging_delay(
            warehouse, requests.stream, staged.stream, at("2020-01-01")
        ),
        "repairs": lambda: repair_folder.stream_repair_folder(
            warehouse, str(repair_dir), cd_index
        ),
    }[job]

    def list_data_and_shuffle_files():
        return {
            *Path(warehouse.folder).rglob("*.parquet"),
            *spark_folder.rglob("shuffle_*.data"),
        }

    def measure_bytes_written(num_rows, day):
        sr_numbers = [uuid.uuid4().hex for _ in range(num_rows)]
        existing_files = list_data_and_shuffle_files()
        requests.land(
            *(
                request(sr_number, WEST_POINT, day, day, bbl=sr_number)
                for sr_number in sr_numbers
            )
        )
        feed.land(
            *(change(1, sr_number, WEST_POINT, created=day) for sr_number in sr_numbers)
        )
        (repair_dir / f"{day}.csv").write_text(
            "SR_NUMBER,LAT,LON\n"
            + "".join(f"{sr_number},0.5,0.5\n" for sr_number in sr_numbers)
        )
        start_query().awaitTermination()
        return sum(
            file.stat().st_size
            for file in list_data_and_shuffle_files() - existing_files
            if file.exists()
        )

    assert measure_bytes_written(10_000, "2024-06-01") > 300_000
    assert measure_bytes_written(1, "2021-01-01") < 30_000


def test_sliding_windows_use_broadcast_only_for_small_batches(
    spark, warehouse, requests, override, monkeypatch
):
    override("spark.wardmark.batchBroadcastBytes", 2000)
    plans, original_append = [], BatchLog.append

    def capture_plan_and_append(log, df, batch_id):
        plans.append(make.get_executed_plan(df))
        original_append(log, df, batch_id)

    monkeypatch.setattr(BatchLog, "append", capture_plan_and_append)
    tags_df = make.tags(spark, [(str(n), "CD", "101") for n in range(100)])
    for batch_size in (1, 100):
        requests.land(
            *(request(str(n), created="2024-03-09 12:00") for n in range(batch_size))
        )
        freshness.stream_sliding_freshness(
            warehouse, requests.stream, tags_df
        ).awaitTermination()
    assert ["Broadcast" in plan for plan in plans] == [True, False]
    assert to_multiset(
        freshness.read_sliding_freshness(warehouse).select("geoid", "sr_count")
    ) == {("101", 101): 4}
