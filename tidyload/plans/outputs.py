"""Writing cleaned tables out: CSV folders, catalog tables, named views and a quarantine split.

The ``run_*`` jobs read the Parquet extracts of a folder, write to a new folder
under the session's shared root (``spark.checkpoint.dir``) or to a database of
the catalog located there, and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyload import schemas as S
from tidyload.functions import parse_date, parse_money, strip_chars
from tidyload.plans.cleaning import (
    CLEAN_CUSTOMERS_SQL,
    clean_accounts,
    clean_accounts_sql,
    clean_customers,
    clean_transactions,
    clean_transactions_sql,
    day_first_date_sql,
    money_sql,
)
from tidyload.plans.loads import TARGETS, refresh_combined_tables
from tidyload.session import work_database, work_dir
from tidyload.sinks.catalog import write_table
from tidyload.sinks.csv import write_csv
from tidyload.sources.csv import read_csv
from tidyload.sources.tables import read_table


def _clean_base(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    if target == "accounts":
        return clean_accounts(read_table(spark, source_dir, "bank_accounts").select(*S.ACCOUNT_COLUMNS))
    if target == "customers":
        return clean_customers(read_table(spark, source_dir, "bank_customers").select(*S.CUSTOMER_COLUMNS))
    return clean_transactions(read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS))


def _clean_delta_batch(spark: SparkSession, source_dir: str, target: str, batch_no: int) -> DataFrame:
    name = {"accounts": "account_deltas", "customers": "customer_deltas", "transactions": "transaction_deltas"}[target]
    batch = read_table(spark, source_dir, name).filter(F.col("batch_no") == batch_no).drop(*S.BATCH_COLUMNS)
    if target == "accounts":
        return clean_accounts(batch)
    if target == "customers":
        return clean_customers(batch)
    return clean_transactions(batch)


def run_csv_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned accounts written to a new headed CSV folder, read back with the cleaned schema."""
    path = work_dir(spark, "csv_sink")
    write_csv(_clean_base(spark, source_dir, "accounts"), path)
    return read_csv(spark, path, S.CLEAN_ACCOUNTS)


def run_csv_sink_single(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers written as a headed CSV folder with exactly one data file, read back."""
    path = work_dir(spark, "csv_sink_single")
    write_csv(_clean_base(spark, source_dir, "customers"), path, single_file=True)
    return read_csv(spark, path, S.CLEAN_CUSTOMERS)


def run_csv_sink_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delta batch 1 overwrites a CSV folder, then batch 2 is appended to it; the folder read back."""
    path = work_dir(spark, "csv_sink_modes")
    write_csv(_clean_delta_batch(spark, source_dir, "transactions", 1), path, mode="overwrite")
    write_csv(_clean_delta_batch(spark, source_dir, "transactions", 2), path, mode="append")
    return read_csv(spark, path, S.CLEAN_TRANSACTIONS)


def run_table_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned accounts replacing the catalog table accounts_table, read back."""
    name = f"{work_database(spark)}.accounts_table"
    write_table(_clean_base(spark, source_dir, "accounts"), name, mode="overwrite")
    return spark.table(name)


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Register each frame as a temporary view under its name, replacing an older one."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def view_row_counts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """view_name, rows: the rows a ``SELECT *`` over each view returns."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS rows FROM (SELECT * FROM {n})") for n in names]
    return reduce(DataFrame.unionByName, parts)


def run_sql_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned base tables as *_full views and cleaned delta batch 1 as *_add views."""
    frames = {}
    for target in TARGETS:
        frames[f"{target}_full"] = _clean_base(spark, source_dir, target)
        frames[f"{target}_add"] = _clean_delta_batch(spark, source_dir, target, 1)
    register_views(frames)
    return view_row_counts(spark, list(frames))


def run_refresh_combined_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base plus every delta batch per entity, replacing catalog tables and CSV folders."""
    db = work_database(spark)
    bases = {
        "accounts": read_table(spark, source_dir, "bank_accounts"),
        "customers": read_table(spark, source_dir, "bank_customers"),
        "transactions": read_table(spark, source_dir, "bank_transactions"),
    }
    deltas = {
        "accounts": read_table(spark, source_dir, "account_deltas"),
        "customers": read_table(spark, source_dir, "customer_deltas"),
        "transactions": read_table(spark, source_dir, "transaction_deltas"),
    }
    tables = {t: f"{db}.{t}_table" for t in TARGETS}
    return refresh_combined_tables(spark, bases, deltas, work_dir(spark, "combined_csv"), tables)


def extract_columns(
    spark: SparkSession, source: str, schema: T.StructType, columns: Sequence[str], target: str
) -> DataFrame:
    """Read a headed CSV with ``schema``, keep ``columns`` and write them as a headed CSV folder.

    Returns the folder read back. With one column, NULL rows are written as
    ``""`` and read back as NULL, so no row is lost.
    """
    kept = read_csv(spark, source, schema).select(*columns)
    write_csv(kept, target)
    out_schema = T.StructType([schema[c] for c in columns])
    return read_csv(spark, target, out_schema, keep_empty_text=len(columns) > 1)


# Reasons a raw transaction cannot be loaded, in alphabetical order.
QUARANTINE_REASONS = ("bad_amount", "bad_date", "no_account", "no_id", "no_type")


def transaction_reasons(df: DataFrame) -> DataFrame:
    """Raw transactions with ``reasons``: the alphabetically ordered reasons the row cannot be loaded.

    The parsed amount and date are kept in hidden columns so that loading the
    passing rows reuses them instead of parsing again.
    """
    parsed = df.withColumns({
        "__amount": parse_money("amount"),
        "__date": parse_date("transaction_date"),
    })
    checks = {
        "bad_amount": F.col("__amount").isNull(),
        "bad_date": F.col("__date").isNull(),
        "no_account": F.col("account_id").isNull(),
        "no_id": F.col("transaction_id").isNull(),
        "no_type": F.col("transaction_type").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]))
    return parsed.withColumn("reasons", reasons)


def quarantine(df: DataFrame, load_target: str, quarantine_target: str) -> None:
    """Write passing rows, cleaned, to ``load_target`` and failing rows with reasons to ``quarantine_target``.

    The two predicates are complements, so every input row lands in exactly one
    target. Both are Parquet folders written without a shuffle, and each row's
    amount and date are parsed once per write.
    """
    checked = transaction_reasons(df)
    passing = checked.filter(F.size("reasons") == 0).select(
        "transaction_id", "account_id",
        strip_chars("transaction_type", "- ").alias("transaction_type"),
        F.col("__amount").alias("amount"), F.col("__date").alias("transaction_date"),
    )
    passing.write.mode("errorifexists").parquet(load_target)
    failing = checked.filter(F.size("reasons") > 0).select(*df.columns, "reasons")
    failing.write.mode("errorifexists").parquet(quarantine_target)


def run_quarantine_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split raw transactions into loaded rows and quarantined rows; returns the quarantine."""
    base = work_dir(spark, "quarantine")
    raw = read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS)
    quarantine(raw, f"{base}/loaded", f"{base}/quarantined")
    return spark.read.parquet(f"{base}/quarantined")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the tables as views.

QUARANTINE_TRANSACTIONS_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN {money_sql('amount')} IS NULL THEN 'bad_amount' END,
      CASE WHEN {day_first_date_sql('transaction_date')} IS NULL THEN 'bad_date' END,
      CASE WHEN account_id IS NULL THEN 'no_account' END,
      CASE WHEN transaction_id IS NULL THEN 'no_id' END,
      CASE WHEN transaction_type IS NULL THEN 'no_type' END], lambda x: x IS NOT NULL) AS reasons
  FROM bank_transactions)
WHERE len(reasons) > 0
"""

CSV_SINK_SQL = clean_accounts_sql("bank_accounts")
CSV_SINK_SINGLE_SQL = CLEAN_CUSTOMERS_SQL
TABLE_SINK_SQL = clean_accounts_sql("bank_accounts")
CSV_SINK_MODES_SQL = f"""
{clean_transactions_sql("(SELECT * FROM transaction_deltas WHERE batch_no = 1)")}
UNION ALL
{clean_transactions_sql("(SELECT * FROM transaction_deltas WHERE batch_no = 2)")}
"""


def _customer_batch_sql(where: str) -> str:
    return CLEAN_CUSTOMERS_SQL.replace(
        "bank_customers", f"(SELECT * EXCLUDE (batch_no, received_at) FROM customer_deltas WHERE {where})"
    )


SQL_VIEWS_SQL = f"""
SELECT 'accounts_full' AS view_name, count(*) AS rows FROM bank_accounts
UNION ALL SELECT 'accounts_add', count(*) FROM account_deltas WHERE batch_no = 1
UNION ALL SELECT 'customers_full', count(*) FROM ({CLEAN_CUSTOMERS_SQL})
UNION ALL SELECT 'customers_add', count(*) FROM ({_customer_batch_sql("batch_no = 1")})
UNION ALL SELECT 'transactions_full', count(*) FROM bank_transactions
UNION ALL SELECT 'transactions_add', count(*) FROM transaction_deltas WHERE batch_no = 1
"""

REFRESH_COMBINED_TABLES_SQL = f"""
SELECT 'accounts' AS target, (SELECT count(*) FROM bank_accounts) + (SELECT count(*) FROM account_deltas) AS rows
UNION ALL SELECT 'customers', (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) +
  (SELECT count(*) FROM (SELECT DISTINCT * FROM (
     SELECT customer_id, name,
            coalesce(age, (SELECT CAST(floor(avg(age) + 0.5) AS INTEGER) FROM customer_deltas x
                           WHERE x.batch_no = d.batch_no)) AS age,
            address, postcode, phone_number, email, credit_score, tenure, country,
            CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male'
                 WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS gender,
            products_number, employment_status, estimated_salary, batch_no
     FROM customer_deltas d)))
UNION ALL SELECT 'transactions', (SELECT count(*) FROM bank_transactions) + (SELECT count(*) FROM transaction_deltas)
"""
