"""A heavily duplicated row must not skew a single task when results are joined back to the input."""

import pytest

from tests.llm.corpus import documents, generate_text
from wardmark.llm.decontamination import find_contamination
from wardmark.llm.intermediate import materialize
from wardmark.llm.license_scan import scan_licenses
from wardmark.llm.line_dedup import dedup_lines
from wardmark.llm.quality_rules import apply_quality_rules
from wardmark.llm.suffix_dedup import remove_repeats

BENCHMARK_ITEM = generate_text("item", 12)
TEXT = f"{generate_text('body', 40)}\n{BENCHMARK_ITEM}\nAll rights reserved."
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def find_item(docs):
    return find_contamination(
        docs,
        documents(docs.sparkSession, [(1, BENCHMARK_ITEM)]).withColumnRenamed(
            "doc_id", "item_id"
        ),
    )


@pytest.mark.parametrize(
    "operator",
    [remove_repeats, find_item, dedup_lines, apply_quality_rules, scan_licenses],
)
def test_final_join_splits_skewed_partition(spark, override, operator):
    rows = [(None, TEXT)] * 10_000 + [(n, TEXT) for n in range(10)]
    result_df = operator(materialize(documents(spark, rows).repartition(4)))
    for key, value in LARGE_INPUT_CONF.items():
        override(key, value)
    assert len(result_df.collect()) == len(rows)
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
