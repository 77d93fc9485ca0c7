import duckdb
import pytest

from dealmart.llm import queries
from dealmart.llm.crosscheck import statement


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.nearest_embeddings, "highest_inner_products"),
        (queries.near_duplicate_groups, "jaccard_components"),
        (queries.url_verdicts, "longest_url_rules"),
        (queries.quality_verdicts, "text_measures"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, name):
    conn = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(statement(name))
    actual = query(spark, sample_dir).select(expected.columns).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.fetchall()) != []
