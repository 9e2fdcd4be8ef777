"""Test each catalogue query against its equivalent SQL and on empty tables."""

import pytest

from sessionscore.plans.catalogue import QUERIES, equivalent_sql
from tests import made_up
from tests.compare import assert_matches_sql, collect_records

WITH_SQL = [name for name in QUERIES if equivalent_sql(name)]

# Row counts for the reports that return rows even on empty input.
EXPECTED_ROW_COUNTS = {
    "train_models": 1,
    "converged_intent_model": 3,
    "tune_cart_weight": 4,
    "train_window_model": 1,
    "refit_from_outcomes": 1,
    "next_product_accuracy": 2,
    "ranking_quality": 1,
    "threshold_sweep": 101,
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, equivalent_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = collect_records(QUERIES[name](spark, empty_dir))
    assert len(result) == EXPECTED_ROW_COUNTS.get(name, 0)
    assert not any(isinstance(value, float) for row in result for value in row.values())


@pytest.mark.parametrize(
    "name",
    [
        "publish_model",
        "model_swap_impact",
        "model_swap_on_restart",
        "score_live_traffic",
    ],
)
def test_query_handles_missing_deployed_weights(spark, tmp_path, name):
    tables = made_up.generate_edge_case_tables()
    tables["model_weights"] = [row for row in tables["model_weights"] if row[0] != "v1"]
    data_dir = made_up.write_tables(tmp_path, tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, equivalent_sql(name))
