import pytest

from tests.support.duck import assert_same_rows, connect
from wardmark.catalog import dataset_queries
from wardmark.plain_sql import load_plain_sql

QUERIES_WITH_SQL = {
    name: query for name, query in dataset_queries().items() if load_plain_sql(query)
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_plain_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), connect(data_dir), load_plain_sql(query))
