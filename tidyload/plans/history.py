"""Loads that keep a history: every version of a row, what was rejected, and an audit of each batch.

The stored tables only grow (see ``tidyload.sinks.batches``). A batch is compared with the stored
rows of the ids that it brings; other stored rows are scanned but never shuffled or
written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload import schemas as S
from tidyload.operators.joins import likely_matches
from tidyload.operators.merging import latest_in_batch, new_versions
from tidyload.plans.cleaning import (
    CLEAN_CUSTOMER_DELTAS_SQL,
    CLEAN_CUSTOMERS_SQL,
    clean_accounts,
    clean_customers,
    clean_transactions,
    clean_transactions_sql,
)
from tidyload.plans.merges import ACCOUNT_COLS, ACCOUNT_SOURCES_SQL, ACCOUNT_WINNER_ORDER, CUSTOMER_WINNER_ORDER, ACCOUNT_ORDER
from tidyload.session import work_dir, written
from tidyload.sinks.batches import BatchStore
from tidyload.sources.tables import read_table

ACCOUNT_TYPES = "account_id long, customer_id long, account_type string, balance float, open_date date, last_activity_date date, credit_card string, churn string"
CUSTOMER_TYPES = (
    "customer_id long, name string, age int, address string, postcode string, phone_number string, email string, "
    "credit_score int, tenure int, country string, gender string, products_number int, employment_status string, estimated_salary float"
)
TRANSACTION_TYPES = "transaction_id long, account_id long, transaction_type string, amount float, transaction_date date"
AUDIT_TYPES = "target string, batch_no int, read_rows long, rejected_rows long, new_ids long, changed_ids long"
VERSION = ", from_batch int, known boolean"

Source = Callable[[int], DataFrame]


def batch_source(base: DataFrame, deltas: DataFrame, columns: list[str], clean: Callable[[DataFrame], DataFrame]) -> Source:
    """The cleaned rows of one batch, cleaned on their own; batch 0 is the base. The scan reads that batch only."""
    return lambda batch_no: clean((deltas.filter(F.col("batch_no") == batch_no) if batch_no else base).select(*columns))


def batch_numbers(*deltas: DataFrame) -> list[int]:
    """0 for the base, then every batch number of any delta table, ascending."""
    found = {row.batch_no for df in deltas for row in df.select("batch_no").distinct().collect()}
    return [0, *sorted(found)]


# ---------------------------------------------------------------------------
# Versions of accounts.


def load_account_versions(store: BatchStore, accounts: Source, batches: list[int]) -> None:
    """Load the ``batches`` that ``store`` does not hold yet, in ascending order.

    A batch adds the rows that differ from their account's current version. A batch that is
    already loaded adds nothing, and neither does one that repeats what is stored.
    """
    done = set(store.batches())
    for batch_no in sorted(set(batches) - done):
        load = store.begin(batch_no)
        rows = latest_in_batch(accounts(batch_no), "account_id", ACCOUNT_ORDER)
        stored = store.read("accounts", ACCOUNT_TYPES + VERSION)
        added = load.write("accounts", new_versions(stored, rows, "account_id", "from_batch").select(*rows.columns, F.lit(batch_no).alias("from_batch"), "known"))
        load.commit(added.agg(F.count(F.lit(1)).alias("versions")))


def account_versions(store: BatchStore) -> DataFrame:
    """Every stored version with ``from_batch`` and ``to_batch``, the batch that replaced it (NULL: current)."""
    stored = store.read("accounts", ACCOUNT_TYPES + VERSION).drop("known")
    following = F.lead("from_batch").over(Window.partitionBy("account_id").orderBy("from_batch"))
    return stored.withColumn("to_batch", following)


def run_account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each account over the base extract and all delta batches."""
    deltas = read_table(spark, source_dir, "account_deltas")
    accounts = batch_source(read_table(spark, source_dir, "bank_accounts"), deltas, S.ACCOUNT_COLUMNS, clean_accounts)
    store = BatchStore(spark, work_dir(spark, "account-history"))
    load_account_versions(store, accounts, batch_numbers(deltas))
    return account_versions(store)


# ---------------------------------------------------------------------------
# Loads with checked references.


def _checked(rows: DataFrame, key: str, reference: str | None, known: DataFrame | None) -> DataFrame:
    """``rows`` with ``reason``: why a row is rejected, or NULL.

    Only the distinct references of the batch meet the stored ids. What is unknown among them is
    written first, so that both sides of the next join are shuffled and a reference with many rows can be split.
    """
    no_key = F.when(F.col(key).isNull(), f"{key} is missing")
    if reference is None:
        return rows.withColumn("reason", no_key)
    asked = rows.select(reference).dropna().distinct()
    unknown = asked.join(likely_matches(known.select(reference), asked, reference), reference, "left_anti")
    unknown = written(unknown.withColumn("unknown", F.lit(True)), "unknown-references")
    reason = no_key.when(F.col(reference).isNull(), f"{reference} is missing").when(F.col("unknown"), f"{reference} is not stored")
    return rows.join(unknown, reference, "left").select(*rows.columns, reason.alias("reason"))


def _rejects(checked: DataFrame, target: str, key: str) -> DataFrame:
    row = F.to_json(F.struct(*[c for c in checked.columns if c != "reason"]))
    return checked.filter("reason is not null").select(F.lit(target).alias("target"), F.col(key).alias("id"), "reason", row.alias("row"))


def _counted(checked: DataFrame, stored: DataFrame, new: Column, changed: Column) -> tuple[int, ...]:
    """Rows read and rejected, ids added and changed."""
    return *checked.agg(F.count(F.lit(1)), F.count("reason")).first(), *stored.agg(new, changed).first()


def load_validated_batch(store: BatchStore, batch_no: int, customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> None:
    """Load one batch of cleaned rows: customers, then accounts, then transactions.

    A row is rejected if it has no id, or if the customer of an account or the account of a transaction is
    missing or not stored by then. Rejected rows go to the table ``rejects`` with their reason and are
    not tried again. Customers and accounts are stored as new versions of their ids; a transaction is
    stored if no earlier batch stored its id. The commit record is the batch's audit: one row per target.
    """
    load, rejects, audit = store.begin(batch_no), [], []
    new, changed = F.count_if(~F.col("known")), F.count_if("known")
    parent = None
    for target, key, reference, types, rows, order in (
        ("customers", "customer_id", None, CUSTOMER_TYPES, customers, ()),
        ("accounts", "account_id", "customer_id", ACCOUNT_TYPES, accounts, ACCOUNT_ORDER),
    ):
        checked = written(_checked(rows, key, reference, parent), f"checked-{target}")
        accepted = latest_in_batch(checked.filter("reason is null").drop("reason"), key, order)
        versions = new_versions(store.read(target, types + VERSION), accepted, key, "from_batch")
        added = load.write(target, versions.select(*rows.columns, F.lit(batch_no).alias("from_batch"), "known"))
        parent = store.read(target, types + VERSION, load)
        rejects.append(_rejects(checked, target, key))
        audit.append((target, batch_no, *_counted(checked, added, new, changed)))

    checked = written(_checked(transactions, "transaction_id", "account_id", parent), "checked-transactions")
    accepted = checked.filter("reason is null").drop("reason")
    if batch_no:
        stored = likely_matches(store.read("transactions", TRANSACTION_TYPES).select("transaction_id"), accepted, "transaction_id")
        accepted = accepted.distinct().join(stored, "transaction_id", "left_anti").select(*accepted.columns)
    added = load.write("transactions", accepted)
    audit.append(("transactions", batch_no, *_counted(checked, added, F.count_distinct("transaction_id"), F.lit(0))))
    rejects.append(_rejects(checked, "transactions", "transaction_id"))

    load.write("rejects", rejects[0].unionByName(rejects[1]).unionByName(rejects[2]).withColumn("batch_no", F.lit(batch_no)))
    load.commit(store.spark.createDataFrame(audit, AUDIT_TYPES))


def load_audit(store: BatchStore) -> DataFrame:
    """One row per target and loaded batch: rows read and rejected, ids added and changed."""
    return store.read("commits", AUDIT_TYPES)


def run_validated_delta_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the base and every delta batch with checked references; returns the audit."""
    def source(base: str, delta: str, columns: list[str], clean: Callable[[DataFrame], DataFrame]) -> Source:
        return batch_source(read_table(spark, source_dir, base), read_table(spark, source_dir, delta), columns, clean)

    customers = source("bank_customers", "customer_deltas", S.CUSTOMER_COLUMNS, clean_customers)
    accounts = source("bank_accounts", "account_deltas", S.ACCOUNT_COLUMNS, clean_accounts)
    transactions = source("bank_transactions", "transaction_deltas", S.TRANSACTION_COLUMNS, clean_transactions)
    store = BatchStore(spark, work_dir(spark, "validated-load"))
    deltas = [read_table(spark, source_dir, f"{name}_deltas") for name in ("customer", "account", "transaction")]
    for batch_no in batch_numbers(*deltas):
        load_validated_batch(store, batch_no, customers(batch_no), accounts(batch_no), transactions(batch_no))
    return load_audit(store)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the tables as views.

_SAME_AS_BEFORE = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in S.ACCOUNT_COLUMNS)

ACCOUNT_HISTORY_SQL = f"""
WITH {ACCOUNT_SOURCES_SQL},
winners AS (
  SELECT * FROM src WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, rnk ORDER BY {ACCOUNT_WINNER_ORDER}) = 1),
versions AS (SELECT *, {_SAME_AS_BEFORE} AS same FROM winners WINDOW w AS (PARTITION BY account_id ORDER BY rnk))
SELECT {ACCOUNT_COLS}, CAST(rnk AS INTEGER) AS from_batch,
       CAST(lead(rnk) OVER (PARTITION BY account_id ORDER BY rnk) AS INTEGER) AS to_batch
FROM versions WHERE NOT same
"""


def _changes_sql(rows: str, key: str, columns: list[str], order: str) -> str:
    """New and changed ids per batch, from the accepted rows of every source."""
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in columns)
    return f"""
SELECT rnk, count_if(before IS NULL) AS new_ids, count_if(before IS NOT NULL AND NOT same) AS changed_ids
FROM (SELECT rnk, lag({key}) OVER w AS before, {same} AS same
      FROM (SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY {key}, rnk ORDER BY {order}) = 1)
      WINDOW w AS (PARTITION BY {key} ORDER BY rnk))
GROUP BY rnk"""


VALIDATED_DELTA_LOAD_SQL = f"""
WITH {ACCOUNT_SOURCES_SQL},
customers AS (
  SELECT *, 0 AS rnk FROM ({CLEAN_CUSTOMERS_SQL})
  UNION ALL SELECT * FROM ({CLEAN_CUSTOMER_DELTAS_SQL})),
transactions AS (
  SELECT *, 0 AS rnk FROM ({clean_transactions_sql('bank_transactions')})
  UNION ALL SELECT * FROM ({clean_transactions_sql('transaction_deltas', ', batch_no')})),
batches AS (SELECT 0 AS rnk UNION SELECT batch_no FROM customer_deltas UNION SELECT batch_no FROM account_deltas
            UNION SELECT batch_no FROM transaction_deltas),
good_customers AS (SELECT * FROM customers WHERE customer_id IS NOT NULL),
first_customer AS (SELECT customer_id, min(rnk) AS since FROM good_customers GROUP BY 1),
good_accounts AS (SELECT s.* FROM src s JOIN first_customer f ON s.customer_id = f.customer_id AND since <= rnk WHERE account_id IS NOT NULL),
first_account AS (SELECT account_id, min(rnk) AS since FROM good_accounts GROUP BY 1),
good_transactions AS (
  SELECT t.* FROM transactions t JOIN first_account f ON t.account_id = f.account_id AND since <= rnk WHERE transaction_id IS NOT NULL),
first_transaction AS (SELECT transaction_id, min(rnk) AS rnk FROM good_transactions GROUP BY 1),
changes AS (
  SELECT 'customers' AS target, * FROM ({_changes_sql('good_customers', 'customer_id', S.CUSTOMER_COLUMNS, CUSTOMER_WINNER_ORDER)})
  UNION ALL SELECT 'accounts', * FROM ({_changes_sql('good_accounts', 'account_id', S.ACCOUNT_COLUMNS, ACCOUNT_WINNER_ORDER)})
  UNION ALL SELECT 'transactions', rnk, count(*), 0 FROM first_transaction GROUP BY rnk),
seen AS (SELECT 'customers' AS target, rnk, count(*) AS n FROM customers GROUP BY rnk
         UNION ALL SELECT 'accounts', rnk, count(*) FROM src GROUP BY rnk
         UNION ALL SELECT 'transactions', rnk, count(*) FROM transactions GROUP BY rnk),
good AS (SELECT 'customers' AS target, rnk, count(*) AS n FROM good_customers GROUP BY rnk
         UNION ALL SELECT 'accounts', rnk, count(*) FROM good_accounts GROUP BY rnk
         UNION ALL SELECT 'transactions', rnk, count(*) FROM good_transactions GROUP BY rnk)
SELECT t.target, CAST(b.rnk AS INTEGER) AS batch_no, coalesce(s.n, 0) AS read_rows, coalesce(s.n, 0) - coalesce(g.n, 0) AS rejected_rows,
       coalesce(c.new_ids, 0) AS new_ids, coalesce(c.changed_ids, 0) AS changed_ids
FROM batches b CROSS JOIN (SELECT unnest(['customers', 'accounts', 'transactions']) AS target) t
LEFT JOIN seen s ON s.target = t.target AND s.rnk = b.rnk
LEFT JOIN good g ON g.target = t.target AND g.rnk = b.rnk
LEFT JOIN changes c ON c.target = t.target AND c.rnk = b.rnk
"""
