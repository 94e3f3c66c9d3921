"""Monthly totals restated by later batches, compared with SQL and on rows made up for the test."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows
from tidyload.plans import restatements


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_totals_taken_anew_after_every_batch(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = restatements.run_restated_monthly_totals(spark, path)
    assert [t for _, t in got.dtypes] == ["int", "date", "bigint", "decimal(38,2)", "decimal(38,2)"]
    money = {c: got[c].cast("double") for c in ("amount_total", "amount_change")}
    assert_same_rows(got.withColumns(money), path, restatements.RESTATED_MONTHLY_TOTALS_SQL)


def test_a_correction_moves_a_transaction_between_months(spark):
    rows = [
        (1, 7, "Deposit", "10.005", "31/01/2024", 0), (2, 7, "Deposit", None, "01/01/2024", 0), (None, 7, "Deposit", "5", "01/01/2024", 0),
        (1, 7, "Deposit", "10.01", "31/01/2024", 1),  # the same once rounded: changes nothing
        (1, 7, "Deposit", "12", "01/02/2024", 2), (1, 7, "Deposit", "11", "01/02/2024", 2),
        (1, 7, "Deposit", "12", "unknown", 4),
    ]
    frame = spark.createDataFrame(rows, "transaction_id long, account_id long, transaction_type string, amount string, transaction_date string, batch_no int")
    got = sorted((r.batch_no, r.month.month, r.transactions, str(r.amount_total), str(r.amount_change)) for r in restatements.restated_monthly_totals(frame).collect())
    assert got == [(0, 1, 2, "10.01", "10.01"), (2, 1, 1, "0.00", "-10.01"), (2, 2, 1, "12.00", "12.00"), (4, 2, 0, "0.00", "-12.00")]
