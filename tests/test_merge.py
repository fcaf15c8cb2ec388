import pytest

from tests.support import builders as make
from tests.support.builders import to_multiset
from tests.support.faults import InjectedFailure, fail_on_call
from wardmark.plans.change_feed import retag_changed_requests
from wardmark.plans.merge import (
    insert_missing_tags,
    replay_staged_runs,
    upsert_membership,
)
from wardmark.plans.upkeep import clean_membership
from wardmark.sinks.membership_table import APPLIED_RUNS_KEY
from wardmark.sinks.table import StoredTable
from wardmark.sources import schemas

UNCHANGED_ROWS = [
    ("moved", "BID", "1"),
    ("twice", "CD", "1"),
    ("twice", "CD", "1"),
    (None, "CD", "1"),
    ("moved", None, "1"),
]
STORED_ROWS = [*UNCHANGED_ROWS, ("moved", "CD", "101"), ("border", "CD", "101")]
STAGED_ROWS = [
    *[("new", "CD", "101")] * 2,
    ("moved", "CD", "102"),
    ("border", "CD", "101"),
    ("border", "CD", "102"),
    ("twice", "CD", None),
    (None, "CD", "2"),
]
INSERTED_ROWS = [("new", "CD", "101"), ("moved", "CD", "102"), ("border", "CD", "102")]


@pytest.fixture(autouse=True)
def stored(spark, warehouse):
    warehouse.membership().replace(make.tags(spark, STORED_ROWS))


def make_tags_with_run_id(spark, rows):
    return make.table(spark, f"{schemas.TAGS_SCHEMA}, run_id bigint", rows)


def applied_runs(warehouse):
    return sorted(
        row.run_id
        for row in warehouse.membership()
        .noted_rows(APPLIED_RUNS_KEY, "run_id bigint")
        .collect()
    )


def test_upsert_replaces_tags_per_layer_and_is_idempotent(
    spark, warehouse, at_any_size
):
    for _ in range(2):
        merged_df = upsert_membership(warehouse, make.tags(spark, STAGED_ROWS)).read()
        assert to_multiset(merged_df) == to_multiset(
            [*UNCHANGED_ROWS, *INSERTED_ROWS, ("border", "CD", "101")]
        )


def test_insert_only_merge_preserves_existing_rows_and_is_idempotent(spark, warehouse):
    for _ in range(2):
        merged_df = insert_missing_tags(warehouse, make.tags(spark, STAGED_ROWS)).read()
        assert to_multiset(merged_df) == to_multiset(
            [
                *((*row, None) for row in STORED_ROWS),
                *((*row, True) for row in INSERTED_ROWS),
            ]
        )


def test_replay_resumes_pending_runs_after_failure(spark, warehouse):
    staged_df = make_tags_with_run_id(
        spark,
        [
            ("a", "CD", "1", 10),
            ("b", "CD", "1", 10),
            ("a", "CD", "2", 20),
            ("a", "CD", None, 30),
        ],
    )
    with fail_on_call(StoredTable, "upsert", 2), pytest.raises(InjectedFailure):
        replay_staged_runs(warehouse, staged_df, runs_per_merge=1)
    assert applied_runs(warehouse) == [10]

    table = replay_staged_runs(warehouse, staged_df)
    assert applied_runs(warehouse) == [10, 20, 30]
    assert to_multiset(table.read()) == to_multiset(
        [
            *((*row, None) for row in STORED_ROWS),
            ("a", "CD", "2", 20),
            ("b", "CD", "1", 10),
        ]
    )


def test_late_arriving_run_does_not_overwrite_newer_run(spark, warehouse):
    newer_rows = [("a", "CD", "2", 20)]
    replay_staged_runs(warehouse, make_tags_with_run_id(spark, newer_rows))
    table = replay_staged_runs(
        warehouse,
        make_tags_with_run_id(
            spark, [*newer_rows, ("a", "CD", "1", 10), ("b", "CD", "1", 10)]
        ),
    )
    assert to_multiset(table.read().filter("run_id IS NOT NULL")) == to_multiset(
        [*newer_rows, ("b", "CD", "1", 10)]
    )


def test_late_runs_and_files_do_not_overwrite_newer_tags_after_other_jobs(
    spark, warehouse, town, town_index
):
    def append_repair_file(file_name, geoid):
        repairs_df = make.table(
            spark,
            f"{schemas.TAGS_SCHEMA}, file_name string",
            [("fixed", "CD", geoid, file_name)],
        )
        warehouse.membership().repairs.append(repairs_df)

    sr_numbers = ["replayed", "retagged", "fixed"]
    replay_staged_runs(
        warehouse,
        make_tags_with_run_id(
            spark, [(sr_number, "CD", "102", 9) for sr_number in sr_numbers[:2]]
        ),
    )
    append_repair_file("9.csv", "102")

    upsert_membership(
        warehouse,
        make.tags(spark, [("unrelated", "CD", "101"), ("retagged", "CD", "102")]),
    )
    insert_missing_tags(warehouse, make.tags(spark, [("another", "CD", "101")]))
    retag_changed_requests(
        warehouse,
        make.changes(spark, [make.change(1, "unrelated", make.EAST_POINT)]),
        town_index,
    )
    clean_membership(
        warehouse,
        warehouse.membership().read(),
        make.requests(spark, map(make.request, sr_numbers)),
        town,
    )

    append_repair_file("3.csv", "101")
    table = replay_staged_runs(
        warehouse,
        make_tags_with_run_id(
            spark, [(sr_number, "CD", "101", 3) for sr_number in sr_numbers[:2]]
        ),
    )
    assert to_multiset(table.read().select("sr_number", "geoid")) == to_multiset(
        (sr_number, "102") for sr_number in sr_numbers
    )


def test_merged_table_read_prunes_partitions_without_shuffle(spark, warehouse):
    edge_case_rows = [
        ("odd", layer, "1")
        for layer in ("", "__HIVE_DEFAULT_PARTITION__", "007", "a/b ")
    ]
    merged_df = upsert_membership(warehouse, make.tags(spark, edge_case_rows)).read()
    assert to_multiset(merged_df) == to_multiset([*STORED_ROWS, *edge_case_rows])
    plan = make.get_executed_plan(merged_df.filter("type = 'CD'"))
    assert (
        "PartitionFilters: [isnotnull(type" in plan
        and "Exchange" not in plan
        and "Join" not in plan
    )
