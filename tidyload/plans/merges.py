"""Jobs that merge delta batches into stored state.

Appending a delta (what the incremental load does) keeps every row, so resent
and changed rows pile up. These jobs are the alternatives a data team needs:
stacking (``combine_batches``), upserting by key with the latest batch winning,
inserting only unseen keys, and classifying what each delta row would change.
Each source is cleaned on its own first, exactly as it would have been loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload import schemas as S
from tidyload.operators.merging import RANK, classify_changes, combine_batches, insert_new_keys, upsert_latest
from tidyload.plans.cleaning import (
    CLEAN_CUSTOMER_DELTAS_SQL,
    CLEAN_CUSTOMERS_SQL,
    clean_accounts,
    clean_accounts_sql,
    clean_customers,
    clean_customers_per_batch,
    clean_transactions,
    clean_transactions_sql,
)
from tidyload.sources.tables import read_table

# Within one source, the account row with the latest activity, then the highest balance, wins.
ACCOUNT_ORDER = ("last_activity_date", "balance")


def ranked_accounts(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """Cleaned base accounts at rank 0 and cleaned delta rows ranked by batch_no."""
    cleaned_base = clean_accounts(base.select(*S.ACCOUNT_COLUMNS)).withColumn(RANK, F.lit(0))
    cleaned_deltas = clean_accounts(deltas.select(*S.ACCOUNT_COLUMNS, "batch_no")).select(
        *S.ACCOUNT_COLUMNS, F.col("batch_no").cast("int").alias(RANK)
    )
    return cleaned_base.unionByName(cleaned_deltas)


def ranked_customers(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """Cleaned base customers at rank 0 and each delta batch cleaned on its own, ranked by batch_no."""
    cleaned_base = clean_customers(base.select(*S.CUSTOMER_COLUMNS)).withColumn(RANK, F.lit(0))
    cleaned_deltas = clean_customers_per_batch(deltas, "batch_no").select(
        *S.CUSTOMER_COLUMNS, F.col("batch_no").cast("int").alias(RANK)
    )
    return cleaned_base.unionByName(cleaned_deltas)


def run_upsert_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned accounts with every delta batch merged by account_id, the latest batch winning."""
    ranked = ranked_accounts(read_table(spark, source_dir, "bank_accounts"),
                             read_table(spark, source_dir, "account_deltas"))
    return upsert_latest(ranked, "account_id", ACCOUNT_ORDER)


def run_upsert_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers with every delta batch merged by customer_id, the latest batch winning."""
    ranked = ranked_customers(read_table(spark, source_dir, "bank_customers"),
                              read_table(spark, source_dir, "customer_deltas"))
    return upsert_latest(ranked, "customer_id")


def run_merge_new_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned base transactions plus delta transactions whose id is not stored yet."""
    base = clean_transactions(read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS))
    deltas = clean_transactions(
        read_table(spark, source_dir, "transaction_deltas").select(*S.TRANSACTION_COLUMNS, "batch_no")
    )
    return insert_new_keys(base, deltas, "transaction_id", "batch_no")


def run_delta_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per account delta batch that are new, changed, unchanged or without key."""
    base = clean_accounts(read_table(spark, source_dir, "bank_accounts").select(*S.ACCOUNT_COLUMNS))
    deltas = clean_accounts(read_table(spark, source_dir, "account_deltas").select(*S.ACCOUNT_COLUMNS, "batch_no"))
    summary = classify_changes(base, deltas, "account_id", "batch_no", ACCOUNT_ORDER)
    return summary.select(F.col("batch_no").cast("int").alias("batch_no"), "change", "rows")


def run_combine_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned base accounts stacked with every cleaned delta batch, all rows kept."""
    base = clean_accounts(read_table(spark, source_dir, "bank_accounts").select(*S.ACCOUNT_COLUMNS))
    deltas = clean_accounts(read_table(spark, source_dir, "account_deltas").select(*S.ACCOUNT_COLUMNS))
    return combine_batches([base, deltas])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the tables as views.

_ACCOUNT_REST = "customer_id, account_type, open_date, credit_card, churn"
ACCOUNT_WINNER_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["last_activity_date", "balance", *_ACCOUNT_REST.split(", ")]
)
ACCOUNT_COLS = ", ".join(S.ACCOUNT_COLUMNS)

ACCOUNT_SOURCES_SQL = f"""
src AS (
  SELECT {ACCOUNT_COLS}, 0 AS rnk FROM ({clean_accounts_sql('bank_accounts')})
  UNION ALL
  SELECT {ACCOUNT_COLS}, batch_no AS rnk FROM ({clean_accounts_sql('account_deltas', ', batch_no')}))
"""

UPSERT_ACCOUNTS_SQL = f"""
WITH {ACCOUNT_SOURCES_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY rnk DESC, {ACCOUNT_WINNER_ORDER}) AS rn
  FROM src WHERE account_id IS NOT NULL)
SELECT {ACCOUNT_COLS} FROM ranked WHERE rn = 1
"""

_CUSTOMER_COLS = ", ".join(S.CUSTOMER_COLUMNS)
CUSTOMER_WINNER_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in S.CUSTOMER_COLUMNS[1:])

UPSERT_CUSTOMERS_SQL = f"""
WITH src AS (
  SELECT {_CUSTOMER_COLS}, 0 AS rnk FROM ({CLEAN_CUSTOMERS_SQL})
  UNION ALL
  SELECT {_CUSTOMER_COLS}, batch_no AS rnk FROM ({CLEAN_CUSTOMER_DELTAS_SQL})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rnk DESC, {CUSTOMER_WINNER_ORDER}) AS rn
  FROM src WHERE customer_id IS NOT NULL)
SELECT {_CUSTOMER_COLS} FROM ranked WHERE rn = 1
"""

_TXN_COLS = ", ".join(S.TRANSACTION_COLUMNS)

MERGE_NEW_TRANSACTIONS_SQL = f"""
WITH base AS ({clean_transactions_sql('bank_transactions')}),
d AS ({clean_transactions_sql('transaction_deltas', ', batch_no')}),
first_batch AS (SELECT transaction_id, min(batch_no) AS fb FROM d WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT * FROM base
UNION ALL
SELECT DISTINCT d.transaction_id, d.account_id, d.transaction_type, d.amount, d.transaction_date
FROM d JOIN first_batch f ON d.transaction_id = f.transaction_id AND d.batch_no = f.fb
WHERE d.transaction_id NOT IN (SELECT transaction_id FROM base WHERE transaction_id IS NOT NULL)
"""

_SAME_ACCOUNT = " AND ".join(f"d.{c} IS NOT DISTINCT FROM s.{c}" for c in S.ACCOUNT_COLUMNS[1:])

DELTA_CHANGE_SUMMARY_SQL = f"""
WITH {ACCOUNT_SOURCES_SQL},
per_source AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, rnk ORDER BY {ACCOUNT_WINNER_ORDER}) AS rn
    FROM src WHERE account_id IS NOT NULL) WHERE rn = 1),
d AS (SELECT row_number() OVER () AS rid, * FROM ({clean_accounts_sql('account_deltas', ', batch_no')})),
prior AS (
  SELECT d.rid, max(p.rnk) AS prnk FROM d JOIN per_source p
  ON p.account_id = d.account_id AND p.rnk < d.batch_no GROUP BY d.rid)
SELECT CAST(batch_no AS INTEGER) AS batch_no, change, count(*) AS rows FROM (
  SELECT d.batch_no,
         CASE WHEN d.account_id IS NULL THEN 'no_key'
              WHEN s.account_id IS NULL THEN 'new'
              WHEN {_SAME_ACCOUNT} THEN 'unchanged'
              ELSE 'changed' END AS change
  FROM d LEFT JOIN prior ON d.rid = prior.rid
  LEFT JOIN per_source s ON s.account_id = d.account_id AND s.rnk = prior.prnk)
GROUP BY 1, 2
"""

COMBINE_BATCHES_SQL = f"""
{clean_accounts_sql('bank_accounts')}
UNION ALL
{clean_accounts_sql('account_deltas')}
"""
