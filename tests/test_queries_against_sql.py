"""Compare every query that has an exact result with an independent DuckDB SQL implementation."""

from importlib import import_module

import pytest

from docktide.cli import named_queries
from docktide.modeling.features import FEATURES
from tests.support import assert_matches_sql, collect_sorted

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in named_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_sample_data(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_edge_cases_on_large_data_code_paths(
    spark, awkward_dir, as_if_large, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)


@pytest.mark.parametrize(
    "name", sorted(named_queries().keys() - {case.id for case in CASES})
)
def test_empty_tables_for_queries_without_sql(spark, empty_dir, name):
    expected = (
        sorted((feature, 0, 0) for feature in FEATURES)
        if name == "train_flow_model"
        else []
    )
    assert collect_sorted(named_queries()[name](spark, empty_dir)) == expected
