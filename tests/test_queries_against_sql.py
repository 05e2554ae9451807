"""Tests that every query expressible in SQL returns the same schema and rows as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from scoremill.queries import scoring, scoring_sql
from tests.helpers import assert_same_rows, plain_sql

TOPICS = [
    "tables",
    "history",
    "binning",
    "encoding",
    "scoring",
    "evaluation",
    "monitoring",
    "jobs",
    "streams",
]


def collect_queries_with_sql():
    for topic in TOPICS:
        query_module, sql_module = (
            import_module(f"scoremill.queries.{name}")
            for name in (topic, f"{topic}_sql")
        )
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def results(spark, any_dir, request):
    """Return a future per selected query. Queries run concurrently, as small Spark jobs spend most time waiting."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        queries = dict.fromkeys(params["query"] for params in test_params)
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, any_dir).toArrow(), query
            )
            for query in queries
        }


def assert_matches_sql(actual, data_dir, statement):
    expected = plain_sql(data_dir, statement)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("query", "statement"), list(collect_queries_with_sql()))
def test_query_matches_reference_sql(results, any_dir, query, statement):
    assert_matches_sql(results[query].result(), any_dir, statement)


def test_points_table_matches_reference_sql_and_labels_every_bucket(spark, any_dir):
    points_df = scoring.scorecard_points(spark, any_dir)
    assert_matches_sql(
        points_df.drop("bucket_label").toArrow(),
        any_dir,
        scoring_sql.POINTS_WITHOUT_LABELS,
    )
    assert all(row.bucket_label for row in points_df.collect())
