"""Test every catalog query against its reference SQL on the sample, messy and empty datasets."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfworth.catalog import discover_queries
from shelfworth.sources.schemas import to_ddl
from shelfworth.statements import load_statement
from tests.cases import run_cases_concurrently
from tests.comparing import assert_matches_sql
from tests.watching import watching_writes

QUERIES = discover_queries()

# Results of the sketches, models and panel index are validated in their own test modules.
QUERIES_WITHOUT_SQL = {
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[2] in ("sketches", "models")
}
QUERIES_WITHOUT_SQL.add("panel_cost_index")

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
DOCS_DIR = Path(__file__).parents[1] / "docs"


def assert_scalable(rows: DataFrame) -> None:
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.fixture(scope="module")
def checked(
    request: pytest.FixtureRequest, sample_dir: str, messy_dir: str, empty_dir: str
):
    def check_query(spark: SparkSession, name: str, tables: str) -> None:
        data_dir = {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}[
            tables
        ]
        spark.conf.set("spark.sql.codegen.wholeStage", tables == "sample")
        result_df = QUERIES[name](spark, data_dir)
        if name in QUERIES_WITHOUT_SQL:
            result_df.collect()
        else:
            assert_matches_sql(result_df, load_statement(name), data_dir)
        assert_scalable(result_df)
        assert f"| `{name}` | {to_ddl(dict(result_df.dtypes))} |" in (
            DOCS_DIR / "columns.md"
        ).read_text(encoding="utf-8")

    with watching_writes(assert_scalable):
        yield from run_cases_concurrently(request, check_query)


def test_query_guide_lists_every_query_with_its_docstring():
    guide = (DOCS_DIR / "queries.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in guide
    ] == []
