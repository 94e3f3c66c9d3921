"""Streams over arriving files: restarts lose and repeat nothing, wherever a run was stopped, and
the daily totals follow the watermark rule per batch (checked against a brute-force model)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tidyload.plans.cleaning import clean_transactions
from tidyload.plans.merges import ACCOUNT_ORDER, ranked_accounts
from tidyload.operators.merging import upsert_latest
from tidyload.sources.tables import read_table
from tidyload.streaming import jobs

TXN_SCHEMA = ("transaction_id bigint, account_id bigint, transaction_type string, amount string, "
              "transaction_date string, batch_no int, received_at timestamp_ntz")


def arrive(df, folder, batches):
    for b in batches:
        df.filter(F.col("batch_no") == b).repartition(1).write.mode("append").parquet(folder)


def work() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_clean_stream_restart_keeps_every_row_once(spark, sf01):
    deltas = read_table(spark, sf01, "transaction_deltas")
    w = work()
    arrive(deltas, f"{w}/in", [1, 2])
    jobs.clean_transaction_stream(spark, f"{w}/in", deltas.schema, f"{w}/sink", f"{w}/ck")
    # Restart on the same checkpoint: the first run is stopped, the rest of the files arrive.
    jobs.clean_transaction_stream(spark, f"{w}/in", deltas.schema, f"{w}/sink", f"{w}/ck")
    arrive(deltas, f"{w}/in", [3, 4, 5, 6])
    got = jobs.clean_transaction_stream(spark, f"{w}/in", deltas.schema, f"{w}/sink", f"{w}/ck")
    cols = ["transaction_id", "account_id", "transaction_type", "amount", "transaction_date", "batch_no"]
    expected = clean_transactions(deltas.select(*cols))
    assert sorted(got.select(*cols).collect(), key=str) == sorted(expected.collect(), key=str)


def brute_daily(rows):
    """Model of the rule: per step, drop invalid rows and rows before (max kept date so far - 7 days)."""
    totals, mark = {}, None
    for b in sorted({r[0] for r in rows}):
        kept = [(d, a) for bb, d, a, arrived in rows if bb == b and d is not None and d <= arrived
                and (mark is None or d >= mark - dt.timedelta(days=7))]
        for d, a in kept:
            n, s = totals.get(d, (0, None))
            totals[d] = (n + 1, s if a is None else (a if s is None else s + a))
        if kept:
            latest = max(d for d, _ in kept)
            mark = latest if mark is None else max(mark, latest)
    return totals


# Made-up arrivals: batch 2 carries a row exactly 7 days behind batch 1's latest date (kept),
# one 8 days behind (dropped), one dated after its arrival (invalid) and an unparsable date.
ARRIVALS = [
    (1, 1, "Deposit", "£10.00", "10/01/2025", 1, dt.datetime(2025, 1, 31, 2, 15)),
    (2, 1, "Deposit", "5", "20/01/2025", 1, dt.datetime(2025, 1, 31, 2, 15)),
    (3, 1, "Deposit", "1", "13/01/2025", 2, dt.datetime(2025, 3, 2, 2, 15)),
    (4, 1, "Deposit", "2", "12/01/2025", 2, dt.datetime(2025, 3, 2, 2, 15)),
    (5, 1, "Deposit", "3", "05/03/2025", 2, dt.datetime(2025, 3, 2, 2, 15)),
    (6, 1, "Deposit", "4", "bad", 2, dt.datetime(2025, 3, 2, 2, 15)),
    (7, 1, "Deposit", None, "01/03/2025", 2, dt.datetime(2025, 3, 2, 2, 15)),
    (8, 1, "Deposit", "7", "21/02/2025", 3, dt.datetime(2025, 4, 1, 2, 15)),
    (9, 1, "Deposit", "8", "20/02/2025", 3, dt.datetime(2025, 4, 1, 2, 15)),
]


def daily_totals(spark, w):
    schema = spark.createDataFrame([], TXN_SCHEMA).schema
    got = jobs.daily_amount_stream(spark, f"{w}/in", schema, f"{w}/state", f"{w}/ck")
    return {r.day: (r.transactions, r.amount_total) for r in got.collect()}


def expected_daily_totals():
    return brute_daily([(r[5], _day(r[4]), _money(r[3]), r[6].date()) for r in ARRIVALS])


def test_daily_amounts_follow_the_batch_watermark(spark):
    df = spark.createDataFrame(ARRIVALS, TXN_SCHEMA)
    w = work()
    arrive(df, f"{w}/in", [1, 2])
    daily_totals(spark, w)
    arrive(df, f"{w}/in", [3])
    got = daily_totals(spark, w)
    assert got == expected_daily_totals()
    assert dt.date(2025, 1, 13) in got and dt.date(2025, 1, 12) not in got


@pytest.mark.parametrize("order", [range(9), reversed(range(9))], ids=["ascending", "descending"])
def test_daily_amounts_do_not_depend_on_files(spark, order):
    w = work()
    for i in order:
        spark.createDataFrame([ARRIVALS[i]], TXN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{w}/in")
    assert daily_totals(spark, w) == expected_daily_totals()


def stop_after_writing(monkeypatch, epoch):
    """Let a run fail in ``epoch`` once its state is written, before its progress is recorded."""
    wrote = jobs._OwnVersions.wrote

    def fail(self, epoch_id):
        if epoch_id == epoch:
            raise RuntimeError("stopped")
        wrote(self, epoch_id)

    monkeypatch.setattr(jobs._OwnVersions, "wrote", fail)


def test_daily_amounts_survive_a_stop_in_mid_step(spark, monkeypatch):
    w = work()
    arrive(spark.createDataFrame(ARRIVALS, TXN_SCHEMA), f"{w}/in", [1, 2, 3])
    with monkeypatch.context() as patch:
        stop_after_writing(patch, 1)
        with pytest.raises(Exception, match="stopped"):
            daily_totals(spark, w)
    assert daily_totals(spark, w) == expected_daily_totals()


def _day(text):
    try:
        d, m, y = text.split("/")
        return dt.date(int(y), int(m), int(d))
    except (ValueError, AttributeError):
        return None


def _money(text):
    if text is None:
        return None
    kept = "".join(ch for ch in text if ch.isdigit() or ch == ".")
    try:
        return float(kept)
    except ValueError:
        return None


def test_account_upserts_survive_a_stop_in_mid_step(spark, sf01, monkeypatch):
    base = read_table(spark, sf01, "bank_accounts")
    deltas = read_table(spark, sf01, "account_deltas")
    w = work()
    arrive(deltas, f"{w}/in", [1, 2, 3])
    args = (spark, base, f"{w}/in", deltas.schema, f"{w}/state", f"{w}/ck")
    with monkeypatch.context() as patch:
        stop_after_writing(patch, 1)
        with pytest.raises(Exception, match="stopped"):
            jobs.account_upsert_stream(*args)
    got = jobs.account_upsert_stream(*args)
    expected = upsert_latest(ranked_accounts(base, deltas.filter("batch_no <= 3")), "account_id", ACCOUNT_ORDER)
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)


def test_account_upserts_equal_batch_upsert(spark, sf01):
    base = read_table(spark, sf01, "bank_accounts")
    deltas = read_table(spark, sf01, "account_deltas")
    w = work()
    arrive(deltas, f"{w}/in", [1, 2, 3])
    jobs.account_upsert_stream(spark, base, f"{w}/in", deltas.schema, f"{w}/state", f"{w}/ck")
    # A batch file arriving again (a resend) changes nothing.
    arrive(deltas, f"{w}/in", [2, 4, 5, 6])
    got = jobs.account_upsert_stream(spark, base, f"{w}/in", deltas.schema, f"{w}/state", f"{w}/ck")
    expected = upsert_latest(ranked_accounts(base, deltas), "account_id", ACCOUNT_ORDER)
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)
    assert os.path.isdir(f"{w}/ck")
