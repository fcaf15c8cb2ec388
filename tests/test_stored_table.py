import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import builders as make
from tests.support.builders import to_multiset
from wardmark.filesystem import FileSystem

SCHEMA = "key string, value int"


@pytest.fixture
def table(warehouse):
    return warehouse.table("example", SCHEMA, ["key"])


def make_failing_df(spark):
    value = when(col("id") < 99, 2).otherwise(raise_error("lost the source"))
    return spark.range(0, 100, numPartitions=4).select(
        col("id").cast("string").alias("key"), value.alias("value")
    )


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert not to_multiset(table.read()) and not table.progress()


def test_repeated_upserts_and_appends_match_in_memory_model(spark, warehouse, table):
    rng = random.Random(5)
    log = warehouse.log("log", SCHEMA, ["key"])
    expected = [("kept", 0), ("kept", 0), (None, 0), ("a", 0)]
    for write in (table.replace, log.append):
        write(make.table(spark, SCHEMA, expected))
    for step in range(1, 22):
        rows = [(rng.choice("abcdef"), step) for _ in range(3)]
        for write in (table.upsert, log.append):
            write(make.table(spark, SCHEMA, rows))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        if step % 7 == 0:
            assert (
                to_multiset(table.read())
                == to_multiset(log.latest())
                == to_multiset(expected)
            )
    assert "Exchange" not in make.get_executed_plan(table.read())
    assert to_multiset(log.latest(make.table(spark, "key string", [("kept",)]))) == {
        ("kept", 0): 2
    }


def test_log_append_is_idempotent_and_preserves_earlier_batches(spark, warehouse):
    log = warehouse.log("log", SCHEMA)
    assert not to_multiset(log.history())
    log.append(make.table(spark, SCHEMA, [("a", 1)]), batch_id=0)
    original_files = set(log.history().inputFiles())
    with pytest.raises(Exception, match="lost the source"):
        log.append(make_failing_df(spark), batch_id=1)
    for _ in range(2):
        log.append(make.table(spark, SCHEMA, [("a", 2)]), batch_id=1)
    assert original_files < set(log.history().inputFiles())
    assert to_multiset(log.history()) == to_multiset([("a", 1, 0), ("a", 2, 1)])


def test_failed_save_preserves_published_table(spark, warehouse):
    warehouse.save("lookup", make.table(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="lost the source"):
        warehouse.save("lookup", make_failing_df(spark))
    assert to_multiset(spark.read.parquet(warehouse.path("lookup"))) == to_multiset(
        [("a", 1)]
    )


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_leaves_data_and_progress_unchanged(spark, table, write):
    table.replace(make.table(spark, SCHEMA, [("1", 1)]), {"step": 1})
    with pytest.raises(Exception, match="lost the source"):
        getattr(table, write)(make_failing_df(spark), {"step": 2})
    assert to_multiset(table.read()) == to_multiset([("1", 1)])
    assert table.progress() == {"step": 1}


def test_snapshot_stays_readable_when_table_is_replaced_from_it(spark, table):
    table.replace(make.table(spark, SCHEMA, [("a", 1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
        to_multiset([("a", 1)]),
        to_multiset([("a", 2)]),
    )


def test_version_cannot_be_published_twice(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    fs.create_text(str(tmp_path), "1.json", "first")
    with pytest.raises(FileExistsError):
        fs.create_text(str(tmp_path), "1.json", "second")
    assert Path(tmp_path, "1.json").read_text() == "first"
