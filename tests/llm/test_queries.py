"""Test the dataset queries against the sample corpus."""

import hashlib
from collections import Counter

import pytest

from tests.llm import test_near_dedup, test_suffix_dedup
from tests.llm.corpus import collect_multiset
from tests.support.duck import assert_same_rows, connect
from wardmark.llm import queries
from wardmark.plain_sql import load_plain_sql


@pytest.fixture(scope="module")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture(scope="module")
def texts(duck):
    return duck.sql("SELECT doc_id, text FROM documents").fetchall()


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.url_verdicts])
def test_query_matches_plain_sql(spark, data_dir, duck, query):
    assert_same_rows(query(spark, data_dir), duck, load_plain_sql(query))


def test_repeated_passages_match_brute_force(spark, data_dir, texts):
    assert collect_multiset(queries.repeated_passages(spark, data_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in test_suffix_dedup.brute_force_suffix_dedup(
            texts, 200
        )
    )


def test_near_duplicates_match_brute_force(spark, data_dir, texts):
    assert collect_multiset(queries.near_duplicates(spark, data_dir)) == Counter(
        test_near_dedup.brute_force_near_dedup(texts, 4)
    )


def test_benchmark_leaks_flags_documents_containing_an_item(spark, data_dir, duck):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(lower(d.text), lower(b.text))"
    contaminated_df = (
        queries.benchmark_leaks(spark, data_dir).filter("contaminated").select("doc_id")
    )
    assert collect_multiset(contaminated_df) == Counter(
        duck.sql(expected_sql).fetchall()
    )


def test_held_out_language_accuracy(spark, data_dir, duck):
    true_labels = dict(duck.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = queries.document_languages(spark, data_dir).filter("held_out").collect()
    assert (
        sum(
            row.lang_pred == true_labels[row.doc_id] and not row.rejected
            for row in held_out
        )
        >= 0.97 * len(held_out)
        > 0
    )


def test_high_quality_documents_have_higher_median_likelihood(spark, data_dir):
    scored_df = queries.document_likelihoods(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    median_by_quality = dict(
        scored_df.groupBy("quality").agg({"score_per_token": "median"}).collect()
    )
    assert median_by_quality[1] > median_by_quality[0]
