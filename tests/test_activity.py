"""Unusual transactions against a brute-force version, on random rows and on one very busy account."""

from __future__ import annotations

import datetime as dt
import random

from tidyload.plans.activity import customer_profiles, unusual_transactions
from tidyload.plans.history import ACCOUNT_TYPES, CUSTOMER_TYPES, TRANSACTION_TYPES

START = dt.date(2024, 1, 1)


def brute_force(rows):
    found = set()
    rows = {r for r in rows if None not in (r[1], r[3], r[4])}
    for r in rows:
        past = [q[3] for q in rows if q[1] == r[1] and 1 <= (r[4] - q[4]).days <= 90]
        if len(past) >= 10 and r[3] > 10 * sum(past) / len(past):
            found.add((r[0], len(past), round(sum(past) / len(past), 6)))
    return found


def test_unusual_transactions_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        day = START + dt.timedelta(rng.randrange(300))
        amount = rng.choice([1.0, 2.0, 3.0, 4.0, 500.0 if rng.random() < 0.2 else 2.5])
        rows.append((i, rng.choice([1, 1, 1, 2, 3, None]), "x", amount if rng.random() < 0.97 else None, day if rng.random() < 0.97 else None))
    rows += rows[:50]
    got = unusual_transactions(spark.createDataFrame(rows, TRANSACTION_TYPES)).collect()
    assert {(r.transaction_id, r.history_rows, round(r.history_mean, 6)) for r in got} == brute_force(rows) and got
    assert len({r.transaction_id for r in got}) == len(got)


def test_the_window_slides_over_days_not_transactions(spark, sf01):
    plan = unusual_transactions(spark.createDataFrame([], TRANSACTION_TYPES))._jdf.queryExecution().executedPlan().toString()
    window = plan[plan.index("Window"):]
    # Below the window: sort, shuffle by account, then the sums per account and day.
    assert "partial_sum" in window and "HashAggregate(keys=[account_id" in window


def test_profiles_of_customers_without_accounts_and_of_periods(spark):
    customers = spark.createDataFrame([(1,) + (None,) * 13, (2,) + (None,) * 13], CUSTOMER_TYPES)
    accounts = spark.createDataFrame([(7, 1, None, None, None, None, "No", "y"), (8, 9, None, 1.0, None, None, "Yes", "1")], ACCOUNT_TYPES)
    days = [dt.date(2024, 10, 3), dt.date(2024, 10, 2), dt.date(2024, 7, 5), dt.date(2024, 7, 4), dt.date(2025, 1, 1), None]
    transactions = spark.createDataFrame([(i, 7, "x", 1.0, d) for i, d in enumerate(days)] * 2, TRANSACTION_TYPES)
    got = {r.customer_id: tuple(r)[5:] for r in customer_profiles(customers, accounts, transactions, dt.date(2024, 12, 31)).collect()}
    assert got == {1: (1, None, False, 1, dt.date(2025, 1, 1), 1, 2), 2: (0, None, False, 0, None, 0, 0)}
