"""Trial runs of the batch jobs on the dataset in ``data_dir``.

Each query runs in a new warehouse under the shared scratch folder, on a copy of the membership table,
and returns the job's output read back from storage. The source dataset is never modified.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardmark.operators.filters import closed_since
from wardmark.operators.layers import CD, EBC
from wardmark.plans import backfill as backfill_job
from wardmark.plans import change_feed, exports, history, merge, refresh, repair, upkeep
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources.dataset import DEFAULT_AS_OF, Dataset


def refresh_rolling(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the nightly job and return the membership table."""
    dataset, warehouse = _load_dataset_and_warehouse(spark, data_dir)
    refresh.refresh_rolling(warehouse, dataset.requests, dataset.features(), as_of)
    return warehouse.membership().read()


def run_row_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the nightly job's staging row counts: input requests, requests with a point, and tags."""
    dataset = Dataset(spark, data_dir)
    closed_requests = closed_since(dataset.requests, as_of)
    run = refresh.stage_tags(
        Warehouse.trial(spark), closed_requests, dataset.index(), refresh.ROLLING_PERIOD
    )
    return run.tags.selectExpr(
        f"{run.request_rows}L AS request_rows",
        f"{run.point_rows}L AS point_rows",
        "count(*) AS tag_rows",
    )


def refresh_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3
) -> DataFrame:
    """Tag the requests closed in one month and return the membership table."""
    dataset, warehouse = _load_dataset_and_warehouse(spark, data_dir)
    refresh.refresh_month(warehouse, dataset.requests, dataset.features(), year, month)
    return warehouse.membership().read()


def backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2000, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Run a backfill and return the membership table, with each row's source period."""
    dataset, warehouse = _load_dataset_and_warehouse(spark, data_dir)
    return backfill_job.backfill(
        warehouse, dataset.requests, dataset.features(), first_month, last_month
    ).read()


def upsert_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged tags as one batch and return the membership table."""
    dataset, warehouse = _load_dataset_and_warehouse(spark, data_dir)
    return merge.upsert_membership(warehouse, dataset.staged).read()


def insert_missing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge and return the membership table, with the new rows flagged."""
    dataset, warehouse = _load_dataset_and_warehouse(spark, data_dir)
    return (
        merge.insert_missing_tags(warehouse, dataset.staged)
        .read()
        .fillna({"inserted": False})
    )


def replay_staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending runs and return the membership table, with each row's source run."""
    dataset, warehouse = _load_dataset_and_warehouse(spark, data_dir)
    return merge.replay_staged_runs(warehouse, dataset.staged).read()


def audit_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a repair and return its outcome for each untagged request."""
    dataset, warehouse = _load_dataset_and_warehouse(spark, data_dir)
    return repair.audit_repair_audit(warehouse, dataset.requests, dataset.features())


def retag_changed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the membership table."""
    dataset, warehouse = _load_dataset_and_warehouse(spark, data_dir)
    return change_feed.retag_changed_requests(
        warehouse, dataset.changes, dataset.index()
    ).read()


def clean_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the membership table and return each distinct row with its validation result."""
    dataset = Dataset(spark, data_dir)
    return upkeep.clean_membership(
        Warehouse.trial(spark), dataset.tags, dataset.requests, dataset.features()
    )


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the district membership history of the changed requests."""
    dataset = Dataset(spark, data_dir)
    return history.write_membership_history(
        Warehouse.trial(spark), dataset.changes, dataset.index()
    )


def maintain_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot's counts per day and community district, then apply the change feed."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    index = dataset.index(CD).materialized()
    change_feed.store_daily_counts(warehouse, dataset.requests, index)
    change_feed.update_daily_counts(warehouse, dataset.requests, dataset.changes, index)
    return change_feed.read_daily_counts(warehouse)


def export_daily_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Export and return the dashboard's daily counts."""
    dataset = Dataset(spark, data_dir)
    return exports.export_daily_counts(
        Warehouse.trial(spark), dataset.requests, dataset.tags, as_of
    )


def export_layer_tags(
    spark: SparkSession, data_dir: str, redo: tuple[int, int] = (2024, 3)
) -> DataFrame:
    """Export block programme tags by closing month, re-export the (year, month) ``redo``, and return all exports."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    index = dataset.index(EBC).materialized()
    exports.export_closing_months(warehouse, dataset.requests, index)
    exports.export_closing_month(warehouse, dataset.requests, index, *redo)
    return exports.read_layer_tags(warehouse)


def export_district_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the per-district request extracts."""
    dataset = Dataset(spark, data_dir)
    return exports.export_district_extracts(
        Warehouse.trial(spark), dataset.requests, dataset.tags
    )


def _load_dataset_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, Warehouse]:
    dataset = Dataset(spark, data_dir)
    return dataset, Warehouse.trial(spark, dataset.tags)
