from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from fleetpulse.llm import queries, queries_sql
from tests.llm.corpus import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan, create_df

QUERIES = [
    queries.temperature_mixture,
    queries.fertility_quality,
    queries.near_duplicates,
    queries.virtual_slot_shards,
    queries.packed_pieces,
    queries.secret_spans,
    queries.compression_language,
    queries.spot_signature_matches,
    queries.repeated_passages,
    queries.page_main_text,
]

# One table has nothing but nulls. The other repeats a row whose UTF-8 is broken on purpose.
DEGENERATE_INPUTS = {
    "nulls": (None, None),
    "broken copies": (7, b"caf\xe9 \xff\xfe token=\xed\xa0\x80"),
}


@pytest.mark.parametrize("name", ["near_duplicates", "repeated_passages"])
def test_a_query_equals_its_statement_on_the_sample(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        statement = connection.sql(getattr(queries_sql, name.upper()))
        result = getattr(queries, name)(spark, sample_dir)
        assert result.columns == statement.columns
        assert_rows_equal(result, statement.fetchall())


@pytest.mark.parametrize("case", DEGENERATE_INPUTS)
def test_every_query_keeps_the_rows_of_a_degenerate_table(spark, tmp_path, case):
    schema = DOCUMENT_SCHEMA.replace("text STRING", "text BINARY")
    raw = create_df(spark, schema, [(*DEGENERATE_INPUTS[case], None, None, None)] * 2)
    docs = with_conflicting_columns(raw.withColumn("text", raw.text.cast("string")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pages = docs.withColumnsRenamed(
        {"doc_id": "page_id", "source": "url", "text": "html"}
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")

    def check(query) -> None:
        result = query(spark.newSession(), str(tmp_path))
        assert len(result.collect()) == 2, query.__name__
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
            assert operator not in get_executed_plan(result)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check, QUERIES))
