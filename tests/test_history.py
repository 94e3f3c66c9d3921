"""Loads that keep a history: reruns, stopped loads, rejected rows and lookups, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tidyload.operators.joins import likely_matches
from tidyload.plans import history, merges
from tidyload.session import work_dir
from tidyload.sinks.batches import BatchStore
from tidyload.sources.tables import read_table


def account(number, owner, balance=1.0):
    return (number, owner, "ISA", balance, None, None, "Yes", None)


def test_reloading_batches_adds_no_version(spark):
    rows = {0: [account(1, 1), account(1, 1, 0.5), account(None, 1)], 1: [account(1, 1)], 2: [account(1, 1, 2.0), account(2, None)], 3: [account(1, 1)]}
    store = BatchStore(spark, work_dir(spark, "history-test"))

    def source(batch_no):
        return spark.createDataFrame(rows[batch_no], history.ACCOUNT_TYPES)

    history.load_account_versions(store, source, [0, 1, 2])
    history.load_account_versions(store, source, [0, 1, 2, 3])
    history.load_account_versions(store, source, [0, 1, 2, 3])
    got = sorted((r.account_id, r.from_batch, r.to_batch, r.balance) for r in history.account_versions(store).collect())
    assert got == [(1, 0, 2, 1.0), (1, 2, 3, 2.0), (1, 3, None, 1.0), (2, 2, None, 1.0)]
    with pytest.raises(ValueError, match="cannot be loaded after"):
        store.begin(2)


def test_current_versions_equal_the_upsert(spark, sf01):
    current = history.run_account_history(spark, sf01).filter("to_batch is null").drop("from_batch", "to_batch")
    merged = merges.run_upsert_accounts(spark, sf01)
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()


def test_a_stopped_load_leaves_nothing_to_read(spark):
    store = BatchStore(spark, work_dir(spark, "stopped-test"))
    store.begin(0).write("t", spark.range(3))
    assert store.batches() == [] and store.read("t", "id long").count() == 0
    load = store.begin(0)
    load.write("t", spark.range(2))
    assert store.read("t", "id long", load).count() == 2
    load.commit(spark.range(1))
    assert store.batches() == [0] and store.read("t", "id long").count() == 2


def test_rejected_rows_are_kept_with_their_reason(spark):
    store = BatchStore(spark, work_dir(spark, "rejects-test"))
    day = dt.date(2024, 5, 1)

    def load(batch_no, customers, accounts, transactions):
        owners = spark.createDataFrame([(c,) + (None,) * 13 for c in customers], history.CUSTOMER_TYPES)
        history.load_validated_batch(store, batch_no, owners, spark.createDataFrame(accounts, history.ACCOUNT_TYPES),
                                     spark.createDataFrame([(*t, "x", 1.0, day) for t in transactions], history.TRANSACTION_TYPES))

    load(0, [1, None], [account(10, 1), account(11, 2), account(12, None)], [(100, 10), (100, 10), (101, 11), (None, 10), (102, None)])
    # Customer 2 arrives later: its new account is accepted, the one rejected before is not tried again.
    load(4, [2], [account(13, 2), account(10, 1, 9.0)], [(100, 13), (103, 13), (103, 13), (104, 11)])
    rejects = {(r.batch_no, r.target, r.id, r.reason) for r in store.read("rejects", "target string, id long, reason string, row string, batch_no int").collect()}
    assert rejects == {
        (0, "customers", None, "customer_id is missing"), (0, "accounts", 11, "customer_id is not stored"), (0, "accounts", 12, "customer_id is missing"),
        (0, "transactions", 101, "account_id is not stored"), (0, "transactions", None, "transaction_id is missing"),
        (0, "transactions", 102, "account_id is missing"), (4, "transactions", 104, "account_id is not stored")}
    audit = {tuple(r) for r in history.load_audit(store).collect()}
    assert audit == {("customers", 0, 2, 1, 1, 0), ("accounts", 0, 3, 2, 1, 0), ("transactions", 0, 5, 3, 1, 0),
                     ("customers", 4, 1, 0, 1, 0), ("accounts", 4, 2, 0, 1, 1), ("transactions", 4, 4, 1, 1, 0)}
    stored = sorted(r.transaction_id for r in store.read("transactions", history.TRANSACTION_TYPES).collect())
    assert stored == [100, 100, 103]


def test_likely_matches_keeps_every_key(spark):
    big = spark.range(200_000).withColumnRenamed("id", "k").unionByName(spark.createDataFrame([(None,)], "k long"))
    keys = spark.createDataFrame([(k,) for k in (0, 5, 5, 199_999, -3, None)], "k long")
    got = {r.k for r in likely_matches(big, keys, "k").collect()}
    assert {0, 5, 199_999} <= got and len(got) < 20 and None not in got


def test_new_transactions_are_looked_up_without_shuffling_stored_ids(spark, sf01):
    """Stored ids meet the filter of arriving ids before any shuffle."""
    merged = merges.run_merge_new_transactions(spark, sf01)
    merged.write.format("noop").mode("overwrite").save()
    stored = read_table(spark, sf01, "bank_transactions").filter("transaction_id is not null").select("transaction_id")
    arriving = read_table(spark, sf01, "transaction_deltas").select("transaction_id")
    left = likely_matches(stored, arriving, "transaction_id")
    shared = stored.join(arriving.dropna().distinct(), "transaction_id", "left_semi").count()
    assert shared <= left.count() <= shared + stored.count() // 100
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    anti = plan[plan.index("LeftAnti"):]
    assert "BroadcastHashJoin [__word#" in anti
