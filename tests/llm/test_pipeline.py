import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text

LANGUAGES = list(SYLLABLES)
FOOTER = generate_text("footer", 8)
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [
    (
        n,
        f"{generate_text(n, 90, LANGUAGES[n % 3])}\n{FOOTER}",
        LANGUAGES[n % 3],
        f"source {n % 2}",
    )
    for n in range(90)
]
BAD_ROW_BY_STAGE = {
    "language_id": (100, "1234 5678 !!!", "en", "source 0"),
    "line_dedup": (101, *CLEAN_ROWS[3][1:]),
    "near_dedup": (102, generate_text(6, 90).upper(), "en", None),
    "decontamination": (
        103,
        f"{generate_text(103, 60)} {BENCHMARK_ITEM}",
        None,
        "source 1",
    ),
}


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [(1, BENCHMARK_ITEM)]).selectExpr(
        "doc_id AS item_id", "text"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_its_bad_row_and_keeps_clean_documents(spark, folder):
    docs = documents(
        spark,
        [*CLEAN_ROWS, *BAD_ROW_BY_STAGE.values(), *make_edge_case_rows()],
        clashing=True,
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    input_dtypes = docs.dtypes
    expected_ids = {row[0] for row in [*CLEAN_ROWS, *BAD_ROW_BY_STAGE.values()]}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        expected_ids.remove(BAD_ROW_BY_STAGE[name][0])
        assert docs.dtypes == input_dtypes
        assert sorted(
            row.doc_id for row in docs.filter("doc_id < 1000").collect()
        ) == sorted(expected_ids)

    assert [
        row.doc_id for row in docs.filter(col("text").contains(FOOTER)).collect()
    ] == [0]
    assert docs.filter("n_chars != length(text) OR text IS NULL").count() == 0
    mixed_df = mix_stage(spark, docs, folder)
    assert mixed_df.dtypes == [*input_dtypes, ("epoch", "bigint")]
    assert mixed_df.filter("source = 'source 0'").count() == 3 * 45


def test_drops_contaminated_document_after_line_dedup_removes_part_of_item(
    spark, tmp_path
):
    first = generate_text("first", 15)
    middle = generate_text("middle", 20)
    last = generate_text("last", 8)
    item = f"{first}\n{middle}\n{last}"
    sf_dir = str(tmp_path)
    documents(spark, [(1, item)]).selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{sf_dir}/benchmark.parquet"
    )
    rows = [
        (n, f"{generate_text(n, 60)} {item} {generate_text(10 + n, 60)}")
        for n in (1, 2)
    ] + [(3, generate_text(3, 60))]

    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, rows), sf_dir
    )
    lines_present = {
        row.doc_id: (first in row.text, middle in row.text)
        for row in deduped_df.collect()
    }
    assert lines_present == {1: (True, True), 2: (True, False), 3: (False, False)}
    assert [
        row.doc_id
        for row in corpus_pipeline.remove_benchmark_leaks(
            spark, deduped_df, sf_dir
        ).collect()
    ] == [3]


def test_runs_on_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
