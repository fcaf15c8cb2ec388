import csv
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from tests.support import builders as make
from tests.support.builders import (
    AS_OF,
    OUTSIDE_POINT,
    BORDER_POINT,
    EAST_POINT,
    PROGRAMME_POINT,
    WEST_POINT,
    to_multiset,
    box,
    request,
)
from tests.support.faults import InjectedFailure, fail_on_call
from wardmark import tuning
from wardmark.plans import exports
from wardmark.plans.backfill import backfill
from wardmark.plans.refresh import refresh_month, refresh_rolling
from wardmark.plans.repair import (
    QUARANTINE_TABLE,
    UNTAGGED_EXPORT,
    audit_repair_audit,
    repair_from_file,
)
from wardmark.plans.upkeep import clean_membership, retag_after_boundary_change
from wardmark.sinks.table import StoredTable
from wardmark.sources.repair_csv import scan_requests_csv


def read_csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_rolling_refresh_merges_and_writes_both_exports(spark, warehouse, town):
    warehouse.membership().replace(
        make.tags(spark, [("moved", "CD", "101"), ("moved", "EBC", "7")])
    )
    requests_df = make.requests(
        spark,
        [
            request("moved", EAST_POINT, "2025-01-18 09:00", "2025-01-19"),
            request("007", PROGRAMME_POINT, "2025-01-01", "2025-01-02"),
            request("no point", None, "2025-01-18 09:00", "2025-01-19"),
            request("open", WEST_POINT, "2025-01-18 09:00"),
            request("long ago", WEST_POINT, "2020-01-01", "2020-01-02"),
        ],
    )
    for _ in range(2):
        result = refresh_rolling(warehouse, requests_df, town, AS_OF)
        assert (result.request_rows, result.point_rows) == (3, 2)
        assert to_multiset(warehouse.membership().read()) == to_multiset(
            [
                ("moved", "CD", "102"),
                ("moved", "EBC", "7"),
                ("007", "CD", "101"),
                ("007", "EBC", "7"),
            ]
        )
        assert read_csv_rows(warehouse.path(exports.DAILY_COUNTS_FILE)) == [
            ["geoid", "sr_count"],
            ["102", "1"],
        ]
        assert to_multiset(exports.read_layer_tags(warehouse)) == to_multiset(
            [("rolling", "007", "EBC", "7")]
        )


def test_failed_merge_raises_and_publishes_nothing(spark, warehouse, town):
    requests_df = make.requests(spark, [request("a", PROGRAMME_POINT, closed=AS_OF)])
    with fail_on_call(StoredTable, "upsert", 1), pytest.raises(InjectedFailure):
        refresh_rolling(warehouse, requests_df, town, AS_OF)
    assert not to_multiset(warehouse.membership().read())
    assert not Path(warehouse.path("exports")).exists()


def test_daily_export_writes_only_header_for_empty_input(spark, warehouse):
    exports.export_daily_counts(
        warehouse, make.requests(spark, []), make.tags(spark, []), AS_OF
    )
    assert read_csv_rows(warehouse.path(exports.DAILY_COUNTS_FILE)) == [
        ["geoid", "sr_count"]
    ]


def test_refresh_month_rerun_overwrites_only_its_own_export(spark, warehouse, town):
    january = request("january", PROGRAMME_POINT, closed="2024-01-15")
    march = request("march", PROGRAMME_POINT, closed="2024-03-01")
    for month, rows in ((1, [january, march]), (3, [january, march]), (1, [march])):
        refresh_month(warehouse, make.requests(spark, rows), town, 2024, month)
    assert to_multiset(exports.read_layer_tags(warehouse)) == to_multiset(
        [("2024-3", "march", "EBC", "7")]
    )
    assert not Path(warehouse.path(exports.DAILY_COUNTS_FILE)).exists()


@pytest.mark.parametrize(("year", "month"), [(2024, None), (None, 3)])
def test_refresh_month_requires_both_year_and_month(
    spark, warehouse, town, year, month
):
    with pytest.raises(ValueError, match="both"):
        refresh_month(warehouse, make.requests(spark, []), town, year, month)


def test_resumed_backfill_matches_sequential_monthly_runs(spark, warehouse, town):
    requests_df = make.requests(
        spark,
        [
            request("moved", PROGRAMME_POINT, closed="2023-11-30 23:59:59"),
            request("moved", EAST_POINT, closed="2024-01-01"),
            request("moved early", EAST_POINT, closed="2023-11-01"),
            request("moved early", WEST_POINT, closed="2023-12-01"),
            request("last", PROGRAMME_POINT, closed="2024-01-31 23:59:59"),
            request("too late", WEST_POINT, closed="2024-02-01"),
        ],
    )

    def run_backfill(**options):
        return backfill(
            warehouse, requests_df, town, date(2023, 11, 1), date(2024, 1, 1), **options
        )

    with fail_on_call(StoredTable, "upsert", 2), pytest.raises(InjectedFailure):
        run_backfill(months_per_step=2)
    for options in ({"months_per_step": 2}, {"resume": False}):
        with fail_on_call(StoredTable, "upsert", 2):
            table = run_backfill(**options)
        assert to_multiset(table.read()) == to_multiset(
            [
                ("moved", "EBC", "7", "2023-11"),
                ("moved", "CD", "102", "2024-1"),
                ("moved early", "CD", "101", "2023-12"),
                ("last", "CD", "101", "2024-1"),
                ("last", "EBC", "7", "2024-1"),
            ]
        )
        exported_df = exports.read_layer_tags(warehouse).select("period", "sr_number")
        assert to_multiset(exported_df) == to_multiset(
            [("2023-11", "moved"), ("2024-1", "last")]
        )


def test_backfill_rerun_clears_export_for_month_without_tags(spark, warehouse, town):
    requests_df = make.requests(
        spark,
        [
            request(day, PROGRAMME_POINT, closed=day)
            for day in ("2024-01-05", "2024-02-05")
        ],
    )
    backfill(warehouse, requests_df, town, date(2024, 1, 1), date(2024, 2, 1))
    backfill(
        warehouse,
        requests_df,
        town.filter("type != 'EBC'"),
        date(2024, 2, 1),
        date(2024, 2, 1),
    )
    assert to_multiset(exports.read_layer_tags(warehouse)) == to_multiset(
        [("2024-1", "2024-01-05", "EBC", "7")]
    )


def test_repair_merges_valid_records_and_quarantines_invalid_ones(
    spark, warehouse, town, tmp_path, caplog
):
    csv_path = tmp_path / "fix.csv"
    csv_path.write_text("LON,LAT,SR_NUMBER\n1.5,0.5,007\nsee map,0.5,008\n")
    repair_from_file(warehouse, str(csv_path), town)
    assert to_multiset(warehouse.membership().read()) == to_multiset(
        [("007", "CD", "102")]
    )
    quarantined_df = spark.read.parquet(warehouse.path(QUARANTINE_TABLE))
    assert to_multiset(quarantined_df) == to_multiset(
        [("fix.csv", 2, "008", 0.5, None, "bad_number")]
    )
    assert "Rejected 0 files and 1 records" in caplog.text


def test_repair_leaves_only_unrepairable_requests_untagged(spark, warehouse, town):
    warehouse.membership().replace(
        make.tags(spark, [("stored", "CD", "101"), (None, "CD", "101")])
    )
    unrepairable = [request("at sea", OUTSIDE_POINT), request("half", {"lat": 0.5})]
    repairable = request(
        "007", BORDER_POINT, caller_comments='made-up, "quoted"\ncomment'
    )
    requests_df = make.requests(
        spark,
        [
            request("stored", WEST_POINT),
            request("blank"),
            repairable,
            repairable,
            *unrepairable,
        ],
    )
    expected_untagged = [("at sea", 0, True), ("half", 0, True)]

    assert to_multiset(audit_repair_audit(warehouse, requests_df, town)) == to_multiset(
        [("007", 2, False), *expected_untagged]
    )
    exported_df = scan_requests_csv(spark, warehouse.path(UNTAGGED_EXPORT))
    assert to_multiset(exported_df.select("verdict")) == {("ok",): 3, ("no_point",): 1}
    assert to_multiset(audit_repair_audit(warehouse, requests_df, town)) == to_multiset(
        expected_untagged
    )


def test_repair_reports_null_duplicate_and_edge_case_ids_once_each(
    spark, warehouse, town, at_any_size
):
    warehouse.membership().replace(
        make.tags(spark, [("untyped", None, None), (None, "CD", "101")])
    )
    edge_case_ids = ["", " untyped ", "NULL", '#"a",\r\nb']
    rows = [
        *(
            request(sr_number, WEST_POINT)
            for sr_number in [*edge_case_ids, "untyped", None, None]
        ),
        *(
            request("moved", point)
            for point in (WEST_POINT, WEST_POINT, EAST_POINT, OUTSIDE_POINT, None)
        ),
        *(request("lost", point) for point in (OUTSIDE_POINT, OUTSIDE_POINT, None)),
        request("no number", {"lon": 0.5, "lat": float("nan")}),
    ]
    expected = [
        *((sr_number, 1, False) for sr_number in edge_case_ids),
        ("moved", 2, False),
        ("lost", 0, True),
        (None, 0, False),
    ]
    assert to_multiset(
        audit_repair_audit(warehouse, make.requests(spark, rows), town)
    ) == to_multiset(expected)


def test_repair_report_is_empty_when_all_requests_are_tagged(spark, warehouse, town):
    warehouse.membership().replace(make.tags(spark, [("stored", "CD", "101")]))
    assert audit_repair_audit(
        warehouse, make.requests(spark, [request("stored", WEST_POINT)]), town
    ).isEmpty()


def test_repair_avoids_redundant_request_and_csv_scans(
    spark, warehouse, town, override
):
    override(tuning.SMALL_INPUT_BYTES.setting, 0)
    warehouse.membership().replace(make.tags(spark, [("stored", "CD", "101")]))
    rows = [
        request("stored", WEST_POINT),
        request("new", WEST_POINT),
        request("lost", OUTSIDE_POINT),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row_read(_):
        rows_read.add(1)
        return True

    report_df = audit_repair_audit(
        warehouse, make.requests(spark, rows).filter(count_row_read("lat")), town
    )
    assert to_multiset(report_df) == to_multiset([("new", 1, False), ("lost", 0, True)])
    # The first audit uses three scans to avoid shuffling full rows. The second needs only two.
    assert rows_read.value <= 5 * len(rows)
    assert "FileScan csv" not in make.get_executed_plan(report_df)


def test_extracts_exclude_pii_and_are_overwritten_on_rerun(spark, warehouse):
    # The caller details are synthetic test data.
    caller_pii = {
        "customer_last": "Nobody",
        "customer_email": "nobody@example.org",
        "incident_address": "1 Nobody Lane",
    }
    requests_df = make.requests(
        spark,
        [request("007", agency="", resolution_desc=' Done, "mostly"\n', **caller_pii)]
        * 2,
    )
    geoids = ["A/B", "..", "", "C3\N{NO-BREAK SPACE}", "C3\t", "001"]

    exports.export_district_extracts(
        warehouse, requests_df, make.tags(spark, [("007", "CD", "retired")])
    )
    exported_df = exports.export_district_extracts(
        warehouse, requests_df, make.tags(spark, [("007", "CBD", g) for g in geoids])
    )
    assert to_multiset(exported_df) == to_multiset(
        ("CBD", g, "007", None, None, None, None, None, ' Done, "mostly"\n')
        for g in geoids
    )
    files = list(Path(warehouse.path(exports.EXTRACTS_FOLDER)).glob("*/*/*.csv"))
    assert len({file.parent for file in files}) == len(geoids)
    assert not any(b"nobody" in file.read_bytes().lower() for file in files)


def test_clean_membership_deduplicates_and_quarantines_invalid_rows(
    spark, warehouse, town
):
    invalid_rows = {
        ("a", "CD", None): "incomplete",
        ("b", "CD", "9"): "unknown_request",
        ("a", "CD", "7"): "unknown_district",
    }
    membership_df = make.tags(
        spark, [("a", "CD", "101"), ("a", "CD", "101"), *invalid_rows]
    )
    clean_membership(
        warehouse, membership_df, make.requests(spark, [request("a")] * 2), town
    )

    cleaned_df = warehouse.membership().read()
    assert to_multiset(cleaned_df) == to_multiset([("a", "CD", "101")])
    assert all("/type=CD/" in file for file in cleaned_df.inputFiles())
    quarantined_df = spark.read.parquet(warehouse.path("quarantine/membership"))
    assert to_multiset(quarantined_df) == to_multiset(
        (*row, 1, reason) for row, reason in invalid_rows.items()
    )


def test_boundary_change_reports_added_and_removed_tags(spark, warehouse, town):
    new_features_df = make.features(
        spark,
        [("CD", "101", [box(0, 0, 1.25, 1)]), ("CD", "103", [box(1.25, 0, 2, 1)])],
    )
    requests_df = make.requests(
        spark,
        [
            request("west", WEST_POINT),
            request("east", EAST_POINT),
            request("east", EAST_POINT),
        ],
    )
    changes_df = retag_after_boundary_change(
        warehouse, requests_df, town, new_features_df
    )
    assert to_multiset(changes_df) == to_multiset(
        [("east", "CD", "102", "lost"), ("east", "CD", "103", "gained")]
    )
    membership_df = spark.read.parquet(warehouse.path("next_edition/membership"))
    assert to_multiset(membership_df) == to_multiset(
        [("west", "CD", "101"), ("east", "CD", "103")]
    )


def test_backfill_scales_task_count_to_bound_rows_per_task(
    spark, warehouse, town, override
):
    override("spark.wardmark.mergeTaskRows", 1000)
    override("spark.sql.shuffle.partitions", 1)
    requests_df = spark.range(20_000).selectExpr(
        "string(id) AS sr_number",
        "0.5D AS lon",
        "0.5D AS lat",
        "timestamp_ntz'2024-01-05 00:00:00' AS closed_date",
    )
    backfill(warehouse, requests_df, town, date(2024, 1, 1), date(2024, 1, 1))
    rows_per_task = Counter()
    for file in Path(warehouse.path("membership")).rglob("part-*.parquet"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert rows_per_task.total() == 20_000 and max(rows_per_task.values()) <= 2500
