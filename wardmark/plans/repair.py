"""Tag the requests that the routine jobs missed. Repairs apply no date filter and publish no tag export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from wardmark.audits.coverage import untagged_requests
from wardmark.operators.membership import deduplicate_tags
from wardmark.plans.refresh import StagedRun, tag_and_merge
from wardmark.scratch import checkpoint_with_metrics
from wardmark.sinks.csv_files import read_csv, write_csv
from wardmark.sinks.database import DatabaseMembership
from wardmark.sinks.warehouse import Warehouse
from wardmark.sources.repair_csv import scan_requests_csv

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine/repair_records"
UNTAGGED_EXPORT = "exports/untagged_requests"


def repair_from_file(
    warehouse: Warehouse,
    path: str,
    features: DataFrame,
    database: DatabaseMembership | None = None,
) -> StagedRun:
    """Tag and merge the valid records from a repair file or a folder of repair files."""
    records = quarantine_invalid_records(
        warehouse, scan_requests_csv(warehouse.spark, path)
    )
    return tag_and_merge(
        warehouse, records.filter("verdict = 'ok'"), features, "repair", database
    )


def quarantine_invalid_records(
    warehouse: Warehouse, records: DataFrame, quarantine_table: str = QUARANTINE_TABLE
) -> DataFrame:
    """Log and quarantine rejected files and invalid records. Return all records, checkpointed to avoid reparsing."""
    records, rejected_counts = checkpoint_with_metrics(
        records,
        files=expr("count_if(verdict = 'bad_header')"),
        records=expr("count_if(verdict NOT IN ('ok', 'bad_header'))"),
    )
    warehouse.save(quarantine_table, records.filter("verdict != 'ok'"))
    if rejected_counts["files"] or rejected_counts["records"]:
        log.warning(
            "Rejected %d files and %d records; see %s",
            rejected_counts["files"],
            rejected_counts["records"],
            warehouse.path(quarantine_table),
        )
    return records


def audit_repair_audit(
    warehouse: Warehouse, requests: DataFrame, features: DataFrame
) -> DataFrame:
    """Export the untagged requests as a repair file, run a repair from it and audit again.

    Returns one row per request found by the first audit, with ``tags_added`` and ``still_untagged``.
    A request that is still untagged cannot be repaired with these boundaries.
    """
    membership = warehouse.membership()
    folder = warehouse.path(UNTAGGED_EXPORT)
    untagged_before = untagged_requests(requests, membership.read())
    repair_df = untagged_before.toDF(
        *(name.upper() for name in untagged_before.columns)
    )
    write_csv(repair_df, folder)
    exported_requests = read_csv(warehouse.spark, folder, repair_df.schema).toDF(
        *untagged_before.columns
    )

    run = tag_and_merge(warehouse, exported_requests, features, "untagged")

    # A merge never leaves a previously tagged request untagged. The newly tagged and still untagged requests
    # therefore add up to exactly the exported set, so the file does not need to be parsed again to list them.
    untagged_after = untagged_requests(
        requests.select("sr_number", "lat"), membership.read()
    )
    still_untagged_ids = untagged_after.select(
        "sr_number", col("sr_number").alias("untagged_id")
    )
    return (
        deduplicate_tags(run.tags)
        .unionByName(still_untagged_ids, allowMissingColumns=True)
        .groupBy("sr_number")
        .agg(
            count("geoid").alias("tags_added"),
            (count("untagged_id") > 0).alias("still_untagged"),
        )
    )
