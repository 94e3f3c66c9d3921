"""Merges and key clusters checked against brute-force Python versions on small rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tidyload import schemas as S
from tidyload.functions import digits_only, trimmed_lower
from tidyload.operators.clusters import key_clusters
from tidyload.operators.merging import RANK, insert_new_keys, merge_into, upsert_latest
from tidyload.operators.profiling import duplicate_report
from tidyload.plans.cleaning import clean_customers
from tidyload.plans.merges import ACCOUNT_ORDER, ranked_accounts, run_upsert_accounts
from tidyload.plans.relations import run_customer_duplicate_clusters
from tidyload.sources.tables import read_table


def brute_clusters(rows):
    """Union-find over rows linked by id, trimmed lower-case email and digits-only phone."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, email, phone in rows:
        keys = []
        if cid is not None:
            keys.append(("id", cid))
        if email is not None and email.strip().lower():
            keys.append(("email", email.strip().lower()))
        if phone is not None and re.sub(r"[^0-9]", "", phone):
            keys.append(("phone", re.sub(r"[^0-9]", "", phone)))
        for k in keys:
            find(k)
        for k in keys[1:]:
            parent[find(k)] = find(keys[0])
    members = {}
    for k in list(parent):
        members.setdefault(find(k), []).append(k)
    out = {}
    for ks in members.values():
        ids = [v for kind, v in ks if kind == "id"]
        for i in ids:
            out[i] = min(ids)
    return out


def test_clusters_small_chain(spark):
    # Made-up customers: 1-2 share an email (other case and padding), 2-3 share a phone with a
    # space inserted, a row without id links 3 and 4, 5 stands alone, empty texts never link.
    rows = [
        (1, "a@example.com", "070 1"), (2, " A@example.com", "0702"), (3, "c@example.com", "07 02"),
        (None, "c@example.com", "0704"), (4, "d@example.com", "0704"), (5, "", ""), (6, "   ", None),
        (1, None, None),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, email string, phone_number string")
    links = {"email": trimmed_lower("email"), "phone": digits_only("phone_number")}
    got = {r.customer_id: r.cluster_id for r in key_clusters(df, "customer_id", links).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6}
    assert got == brute_clusters(rows)


def test_clusters_match_brute_force(spark, sf01):
    rows = [tuple(r) for r in read_table(spark, sf01, "bank_customers").select("customer_id", "email", "phone_number").collect()]
    got = {r.customer_id: r.cluster_id for r in run_customer_duplicate_clusters(spark, sf01).collect()}
    assert got == brute_clusters(rows)


def test_upsert_rerun_of_merged_batch_changes_nothing(spark, sf01):
    base = read_table(spark, sf01, "bank_accounts")
    deltas = read_table(spark, sf01, "account_deltas")
    merged = upsert_latest(ranked_accounts(base, deltas), "account_id", ACCOUNT_ORDER, keep_rank=True)
    again = ranked_accounts(base, deltas.filter(F.col("batch_no") == 2)).filter(F.col(RANK) == 2)
    remerged = upsert_latest(merged.unionByName(again), "account_id", ACCOUNT_ORDER)
    assert sorted(remerged.collect(), key=str) == sorted(run_upsert_accounts(spark, sf01).collect(), key=str)


def test_upsert_one_row_per_key_latest_source(spark):
    rows = [
        (1, "a", 0), (1, "b", 0), (1, "z", 2), (1, None, 2), (2, "q", 1), (None, "n", 3),
    ]
    df = spark.createDataFrame(rows, f"k bigint, v string, {RANK} int")
    got = sorted(tuple(r) for r in upsert_latest(df, "k").collect())
    assert got == [(1, "z"), (2, "q")]


def test_insert_new_keys_rerun_inserts_nothing(spark):
    stored = spark.createDataFrame([(1, "a"), (1, "a"), (None, "x")], "id bigint, v string")
    incoming = spark.createDataFrame(
        [(1, "corrected", 1), (2, "b", 2), (2, "b", 2), (2, "other", 3), (3, "c", 3), (None, "n", 1)],
        "id bigint, v string, batch_no int",
    )
    merged = insert_new_keys(stored, incoming, "id", "batch_no")
    assert sorted(merged.collect(), key=str) == sorted(
        [(1, "a"), (1, "a"), (None, "x"), (2, "b"), (3, "c")], key=str
    )
    again = insert_new_keys(merged, incoming, "id", "batch_no")
    assert again.count() == merged.count()


def test_dedup_removes_sum_of_extra_copies(spark, sf01):
    raw = read_table(spark, sf01, "bank_customers").select(*S.CUSTOMER_COLUMNS)
    extra = duplicate_report(raw).agg(F.sum(F.col("count") - 1)).first()[0] or 0
    assert raw.dropDuplicates().count() == raw.count() - extra


def test_clean_customers_does_not_depend_on_partitioning(spark, sf01):
    raw = read_table(spark, sf01, "bank_customers").select(*S.CUSTOMER_COLUMNS)
    one = sorted(clean_customers(raw.coalesce(1)).collect(), key=str)
    many = sorted(clean_customers(raw.repartition(7)).collect(), key=str)
    assert one == many


def test_merge_into_equals_full_upsert(spark, sf01):
    base = read_table(spark, sf01, "bank_accounts")
    deltas = read_table(spark, sf01, "account_deltas")
    ranked = ranked_accounts(base, deltas)
    stored = upsert_latest(ranked.filter(F.col(RANK) <= 2), "account_id", ACCOUNT_ORDER, keep_rank=True)
    incoming = ranked.filter(F.col(RANK) > 2)
    got = merge_into(stored, incoming, "account_id", ACCOUNT_ORDER)
    want = upsert_latest(ranked, "account_id", ACCOUNT_ORDER, keep_rank=True)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
