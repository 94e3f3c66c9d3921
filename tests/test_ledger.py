"""Balances against ledger entries, compared with SQL and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from oracle import assert_same_rows
from tidyload.plans import ledger


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = ledger.run_balance_reconciliation(spark, path)
    # The SQL side reaches the test as floating-point numbers.
    money = {c: got[c].cast("double") for c in ("balance", "ledger_total", "difference")}
    assert_same_rows(got.withColumns(money), path, ledger.BALANCE_RECONCILIATION_SQL)


def test_entries_before_opening_and_repeats_do_not_count(spark):
    accounts = spark.createDataFrame([(1, "(£10.50)", "02/01/2020"), (2, "5", None), (2, "6", None)], "account_id long, balance string, open_date string")
    day = dt.date(2020, 1, 1)
    rows = [(1, 1, day, "C", 900), (2, 1, day + dt.timedelta(1), "D", 1050), (2, 1, day + dt.timedelta(1), "D", 1050), (3, 2, None, "C", 7)]
    entries = spark.createDataFrame(rows, "entry_id long, account_id long, booked_on date, direction string, value_pence long")
    got = {r.account_id: (r.balance, r.ledger_total, r.difference) for r in ledger.reconcile_balances(accounts, entries).collect()}
    assert got == {1: (Decimal("-10.50"), Decimal("-10.50"), Decimal("0.00")), 2: (None, Decimal("0.07"), None)}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_statements_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = ledger.run_account_statements(spark, path)
    assert [t for c, t in got.dtypes[3:]] == ["decimal(38,2)"] * 4
    assert_same_rows(got.withColumns({c: got[c].cast("double") for c in got.columns[3:]}), path, ledger.ACCOUNT_STATEMENTS_SQL)


def test_statements_carry_balances_per_currency(spark):
    jan, mar = dt.date(2024, 1, 31), dt.date(2024, 3, 1)
    rows = [(1, 7, jan, "C", "GBP", 1000), (1, 7, jan, "C", "GBP", 1000), (2, 7, mar, "D", "GBP", 1), (3, 7, mar, "C", "EUR", 5), (4, 7, mar, "X", "EUR", 9)]
    entries = spark.createDataFrame(rows, "entry_id long, account_id long, booked_on date, direction string, currency string, amount_minor long")
    got = {(r.currency, r.month.month): tuple(map(str, r[3:])) for r in ledger.account_statements(entries).collect()}
    assert got == {("GBP", 1): ("0.00", "10.00", "0.00", "10.00"), ("GBP", 3): ("10.00", "0.00", "0.01", "9.99"), ("EUR", 3): ("0.00", "0.05", "0.00", "0.05")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_overdrafts_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = ledger.run_overdraft_periods(spark, path)
    assert dict(got.dtypes)["lowest_balance"] == "decimal(38,2)"
    assert_same_rows(got.withColumn("lowest_balance", got.lowest_balance.cast("double")), path, ledger.OVERDRAFT_PERIODS_SQL)


def test_zero_ends_an_overdraft_and_dips_within_a_day_do_not_start_one(spark):
    day = lambda n: dt.date(2024, 2, n)
    rows = [(1, 1, day(1), "D", 500), (2, 1, day(3), "D", 100), (3, 1, day(6), "C", 600), (4, 1, day(7), "D", 1), (5, 2, day(2), "D", 9), (6, 2, day(2), "C", 9), (7, 3, day(9), "C", 1)]
    entries = spark.createDataFrame(rows + rows[:1], "entry_id long, account_id long, booked_on date, direction string, value_pence long")
    got = sorted(tuple(r) for r in ledger.overdraft_periods(entries).collect())
    assert got == [(1, day(1), day(5), 5, Decimal("-6.00"), False), (1, day(7), day(9), 3, Decimal("-0.01"), True)]
    assert ledger.overdraft_periods(entries.limit(0)).count() == 0
