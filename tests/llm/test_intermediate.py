import time

from wardmark.llm.intermediate import materialize


def test_materialize_releases_shuffle_files(spark, spark_folder):
    def list_shuffle_files():
        return set(spark_folder.rglob("shuffle_*.data"))

    existing_files = list_shuffle_files()
    deadline = time.monotonic() + 60
    shuffled_df = spark.range(1000).repartition(4, "id")
    materialized_df = materialize(shuffled_df)
    while list_shuffle_files() - existing_files:
        assert time.monotonic() < deadline
        time.sleep(0.1)
    assert len(materialized_df.collect()) == 1000
