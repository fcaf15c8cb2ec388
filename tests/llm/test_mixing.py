from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)
from wardmark.llm.mixing import MixConfig, mix_sources, plan_mix


def sources(spark, counts_by_source):
    """Build a DataFrame with the given number of ten-word documents per source."""
    names = [name for name, count in counts_by_source.items() for _ in range(count)]
    return documents(
        spark, [(n, generate_text(n, 10), None, name) for n, name in enumerate(names)]
    )


def test_caps_targets_redistributes_excess_and_takes_full_epochs_first(
    spark, uncoalesced
):
    docs = sources(spark, {"B": 10, "a": 45, "é": 545, None: 400})
    plan = plan_mix(docs, MixConfig((5, 2, 1))).collect()
    targets = {"B": 300, "a": 1350, "é": 8350 / 6, None: 8350 * 5 / 6}
    for source, expected_copies in {
        "B": {3},
        "a": {3},
        "é": {0, 1},
        None: {1, 2},
    }.items():
        rows = [row for row in plan if row.source == source]
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert {row.copies for row in rows} == expected_copies
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 5
    assert collect_multiset(
        plan_mix(docs.repartition(7), MixConfig((5, 2, 1)))
    ) == Counter(map(tuple, plan))


def test_samples_documents_in_proportion_to_quality(spark):
    quality = expr(
        "CASE doc_id % 4 WHEN 0 THEN 4 WHEN 1 THEN 1 WHEN 2 THEN double('NaN') END"
    )
    plan_df = plan_mix(
        sources(spark, {None: 8000, "unlisted": 8}),
        MixConfig({None: 1, "absent": 9}, budget=0.05),
        quality,
    )
    sampled_rows = plan_df.filter("copies > 0").collect()
    bucket_counts = Counter(row.doc_id % 4 for row in sampled_rows)
    assert {row.source for row in sampled_rows} == {
        None
    } and bucket_counts.total() == 400
    assert (
        set(bucket_counts) == {0, 1} and 2.8 < bucket_counts[0] / bucket_counts[1] < 5
    )


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, "", None, "only blanks")]
    docs = documents(spark, rows, clashing=True)
    plan = plan_mix(docs, MixConfig([1], budget=10, max_epochs=2)).collect()
    assert len(plan) == len(rows) and all(row.taken == 2 * row.size for row in plan)

    mixed_df = mix_sources(
        docs.withColumn("epoch", lit("old")), MixConfig([1], budget=2)
    )
    assert mixed_df.columns == [*docs.columns, "epoch"]
    epochs = collect_multiset(mixed_df.select("doc_id", "epoch"))
    assert epochs.total() == 2 * sum(row.size > 0 for row in plan)
    assert {epoch for doc_id, epoch in epochs if doc_id == 1007} == {0, 1, 2, 3}


def test_samples_duplicate_rows_only_up_to_target(spark):
    plan_df = plan_mix(
        documents(spark, [(1, "two words", None, "a")] * 100),
        MixConfig([1], budget=0.3),
    )
    assert sum(row.taken for row in plan_df.collect()) == 60


def test_empty_input(spark):
    assert mix_sources(documents(spark, []), MixConfig([1])).collect() == []
