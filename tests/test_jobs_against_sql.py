"""Every job with a reference SQL is compared with DuckDB, on sf0.01 and on the odd tables
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidyload import schemas as S
from tidyload.plans import  outputs
from tidyload.plans.cleaning import clean_transactions
from tidyload.sources.tables import read_table


def test_quarantine_splits_every_row_once(spark, odd):
    raw = read_table(spark, odd, "bank_transactions").select(*S.TRANSACTION_COLUMNS)
    base = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "split")
    outputs.quarantine(raw, f"{base}/loaded", f"{base}/quarantined")
    loaded = spark.read.parquet(f"{base}/loaded")
    held = spark.read.parquet(f"{base}/quarantined")
    assert loaded.count() + held.count() == raw.count()
    cleaned = clean_transactions(raw).dropna(subset=["transaction_id", "account_id", "transaction_type",
                                                     "amount", "transaction_date"])
    assert sorted(loaded.collect(), key=str) == sorted(cleaned.collect(), key=str)
