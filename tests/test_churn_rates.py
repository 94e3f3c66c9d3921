"""Churn rates with subtotals, compared with SQL and checked for sums."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows
from tidyload.plans import churn


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(churn.run_churn_rates(spark, path), path, churn.CHURN_RATES_SQL)


def test_every_grouping_adds_up_to_all_accounts(spark):
    accounts = spark.createDataFrame([(1, "Yes", "y"), (1, "No", "NO"), (2, "Yes", "1"), (9, "Yes", "0"), (None, "No", "n"), (2, "No", "?")], "customer_id long, credit_card string, churn string")
    customers = spark.createDataFrame([(1, "Male", 39, "Employed"), (2, "Female", 40, None)], "customer_id long, gender string, age int, employment_status string")
    rows = churn.churn_rates(accounts, customers).collect()
    groupings = {r.grouped_by for r in rows}
    assert len(groupings) == 16 and "gender,age_from,employment_status,credit_card" in groupings
    for name in groupings:
        assert [sum(r[c] for r in rows if r.grouped_by == name) for c in ("accounts", "churned")] == [5, 2]
    assert {(r.age_from, r.accounts, r.churn_rate) for r in rows if r.grouped_by == "age_from"} == {(30, 2, 0.5), (40, 1, 1.0), (None, 2, 0.0)}
