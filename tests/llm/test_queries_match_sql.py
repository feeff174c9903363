"""Compare the exact corpus queries with their reference SQL in DuckDB, on regular and edge-case documents."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelsift.llm import queries, queries_sql
from reelsift.sources.tables import table_path
from tests.helpers import assert_same_table
from tests.llm.corpora import EDGE_CASE_TEXTS

SQL_BY_QUERY = {
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.quality_rule_verdicts: queries_sql.BASE_RULE_RESULTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_dir, tmp_path, query):
    edge_case_docs = pa.table(
        {"doc_id": range(-len(EDGE_CASE_TEXTS), 0), "text": EDGE_CASE_TEXTS}
    )
    regular_docs = pq.read_table(table_path(small_dir, "documents"))
    documents = pa.concat_tables(
        [regular_docs, edge_case_docs], promote_options="permissive"
    )
    pq.write_table(documents, table_path(str(tmp_path), "documents"))
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("documents", documents).sql(SQL_BY_QUERY[query])
        )
    assert_same_table(
        query(spark, str(tmp_path)).select(*expected.column_names).toArrow(), expected
    )
