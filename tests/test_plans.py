"""Tests for every built-in plan against sample, edge-case and empty datasets."""

from pathlib import Path

import pytest

from farebox.plans import get_all_plans, get_reference_sql
from tests.support import assert_matches_sql, connect_duckdb, data_dir

PLANS = get_all_plans()
WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]
WITHOUT_SQL = [name for name in PLANS if name not in WITH_SQL]


@pytest.fixture(params=["sample", "odd", "empty"])
def dataset(request) -> str:
    return (
        data_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dataset")
    )


def test_readme_lists_every_plan():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in PLANS if f"`{name}`" not in readme] == []


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_reference_sql(spark, dataset, name):
    assert_matches_sql(
        PLANS[name](spark, dataset),
        connect_duckdb(dataset),
        get_reference_sql(PLANS[name]),
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_plan_without_reference_sql_handles_empty_tables(spark, empty_dataset, name):
    rows = PLANS[name](spark, empty_dataset).collect()
    if name == "pickup_hotspots":
        assert [row.pickups for row in rows] == [0] * 9
    else:
        assert rows == []
