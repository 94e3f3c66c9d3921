"""Jobs that relate the extracts to each other or summarize transactions.

Transactions are skewed on account_id (a clearing account carries about a
tenth of them). Every job here either groups by that key with map-side partial
aggregation, or joins against a frame holding one row per key, so a hot key
neither gathers its rows in one task nor multiplies rows in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload import schemas as S
from tidyload.functions import digits_only, parse_date, parse_money, trimmed_lower
from tidyload.operators import relations as R
from tidyload.operators.clusters import key_clusters
from tidyload.plans.cleaning import (
    CLEAN_CUSTOMERS_SQL,
    clean_customers,
    clean_transactions,
    clean_transactions_sql,
    day_first_date_sql,
    money_sql,
)
from tidyload.sources.tables import read_table


def run_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts pointing to no customer and transactions pointing to no account."""
    customers = read_table(spark, source_dir, "bank_customers")
    accounts = read_table(spark, source_dir, "bank_accounts")
    transactions = read_table(spark, source_dir, "bank_transactions")
    acc = R.orphan_references(accounts, "customer_id", customers, "customer_id").select(
        F.lit("bank_accounts").alias("table_name"), F.lit("customer_id").alias("column_name"), "*"
    )
    txn = R.orphan_references(transactions, "account_id", accounts, "account_id").select(
        F.lit("bank_transactions").alias("table_name"), F.lit("account_id").alias("column_name"), "*"
    )
    return acc.unionByName(txn)


def run_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accounts per customer id, 0 for customers without accounts."""
    customers = read_table(spark, source_dir, "bank_customers")
    accounts = read_table(spark, source_dir, "bank_accounts")
    return R.distinct_children(customers, "customer_id", accounts, "customer_id", "account_id", "accounts")


def run_transactions_with_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transaction with its parsed amount and its account's single account_type."""
    transactions = read_table(spark, source_dir, "bank_transactions").select(
        "transaction_id", "account_id", parse_money("amount").alias("amount")
    )
    accounts = read_table(spark, source_dir, "bank_accounts").select("account_id", "account_type")
    return R.attach_single_value(transactions, "account_id", accounts, "account_type").select(
        "transaction_id", "account_id", "amount", "account_type"
    )


def run_account_activity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account id (NULL a group): transactions, first_date, last_date."""
    transactions = read_table(spark, source_dir, "bank_transactions")
    return R.activity_by_key(transactions, "account_id", "transaction_date")


def run_late_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delta transactions dated more than 30 days before their file arrived."""
    deltas = read_table(spark, source_dir, "transaction_deltas")
    late = R.late_rows(deltas, "transaction_date", "received_at", 30)
    return late.select("transaction_id", "account_id", "batch_no", "transaction_date", "days_late")


def monthly_totals(cleaned: DataFrame) -> DataFrame:
    """Per month and type: transactions and the double sum of non-NULL amounts."""
    month = F.trunc(F.col("transaction_date"), "month")
    return cleaned.groupBy(month.alias("month"), F.col("transaction_type")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("amount").cast("double")).alias("amount_total"),
    )


def run_monthly_transaction_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned transaction counts and amount totals per month and cleaned type."""
    cleaned = clean_transactions(read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS))
    return monthly_totals(cleaned)


def run_customer_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of customer rows sharing an id, a normalized email or a digits-only phone."""
    customers = read_table(spark, source_dir, "bank_customers").select("customer_id", "email", "phone_number")
    links = {"email": trimmed_lower("email"), "phone": digits_only("phone_number")}
    return key_clusters(customers, "customer_id", links)


def dormant_accounts(accounts: DataFrame, transactions: DataFrame, max_days: int = 365) -> DataFrame:
    """Per distinct non-NULL account: last transaction date, days inactive, dormant flag.

    Days are counted back from the latest transaction date of the whole extract
    (a scalar subquery), so the result does not depend on when the job runs. An
    account without any dated transaction is dormant with NULL days. Transactions
    are reduced to one row per account before the join.
    """
    day = parse_date("transaction_date")
    last = (
        transactions.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max(day).alias("last_transaction_date"))
    )
    as_of = transactions.agg(F.max(day)).scalar()
    ids = accounts.filter(F.col("account_id").isNotNull()).select("account_id").distinct()
    days = F.datediff(as_of, F.col("last_transaction_date"))
    return ids.join(last, "account_id", "left").select(
        "account_id",
        "last_transaction_date",
        days.cast("int").alias("days_inactive"),
        F.coalesce(days > max_days, F.lit(True)).alias("dormant"),
    )


def run_dormant_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with their last transaction date and whether they have been inactive over a year."""
    return dormant_accounts(read_table(spark, source_dir, "bank_accounts"),
                            read_table(spark, source_dir, "bank_transactions"))


def golden_records(cleaned: DataFrame, clusters: DataFrame, id_col: str) -> DataFrame:
    """One record per cluster: cluster_id, the number of member ids, and per column its most held value.

    Each column takes the non-NULL value held by the most rows of the cluster
    (ties to the smallest value); a column with no value in the cluster is NULL.
    Columns are unpivoted into (column, number, text) pairs so that all of them
    are counted in one grouped pass; numbers keep their numeric order.
    """
    cols = [c for c in cleaned.columns if c != id_col]
    numeric = {f.name for f in cleaned.schema.fields if f.dataType.typeName() in ("integer", "long", "float", "double")}
    rows = cleaned.join(clusters, id_col)
    pairs = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"),
            (F.lit(None).cast("string") if c in numeric else F.col(c)).alias("txt"),
        )
        for c in cols
    ])
    values = rows.select("cluster_id", F.inline(pairs)).filter(F.col("num").isNotNull() | F.col("txt").isNotNull())
    counted = values.groupBy("cluster_id", "column_name", "num", "txt").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("cluster_id", "column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("num").alias("num"), F.col("txt").alias("txt"))).alias("b")
    )
    wide = best.groupBy("cluster_id").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("b.num" if c in numeric else "b.txt"))).alias(c) for c in cols
    ])
    members = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("customers"))
    typed = [F.col(c).cast(cleaned.schema[c].dataType).alias(c) for c in cols]
    return members.join(wide, "cluster_id", "left").select("cluster_id", "customers", *typed)


def run_customer_golden_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One surviving record per duplicate customer cluster, built from the cleaned customer rows."""
    raw = read_table(spark, source_dir, "bank_customers")
    links = {"email": trimmed_lower("email"), "phone": digits_only("phone_number")}
    clusters = key_clusters(raw.select("customer_id", "email", "phone_number"), "customer_id", links)
    cleaned = clean_customers(raw.select(*S.CUSTOMER_COLUMNS))
    return golden_records(cleaned, clusters, "customer_id")


def double_submits(cleaned: DataFrame) -> DataFrame:
    """Groups of cleaned transactions alike in account, type, amount and date under 2+ distinct ids.

    Exact repeats share their id and are caught by whole-row deduplication; a
    payment submitted again under a new id only shows up here. Rows with a NULL
    in any of the four columns or in the id are left out. The grouping keys
    include the date and amount, so even the busiest account spreads over many
    groups. Ids seldom repeat, so grouping the rows where they are read would
    hold a whole file split in memory and fold next to nothing: they are dealt
    over all shuffle partitions first.
    """
    keys = ["account_id", "transaction_type", "amount", "transaction_date"]
    partitions = int(cleaned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cleaned.filter(F.col("transaction_id").isNotNull()).dropna(subset=keys)
    rows = rows.repartition(partitions, *keys, "transaction_id")
    per_id = rows.groupBy(*keys, "transaction_id").agg(F.count(F.lit(1)).alias("__n"))
    groups = per_id.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_ids"), F.sum("__n").cast("bigint").alias("rows")
    )
    return groups.filter(F.col("transaction_ids") >= 2)


def run_suspected_double_submits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned transactions that look like one payment submitted under several ids."""
    cleaned = clean_transactions(read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS))
    return double_submits(cleaned)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the tables as views.

ORPHAN_REFERENCES_SQL = """
SELECT 'bank_accounts' AS table_name, 'customer_id' AS column_name,
       count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_keys
FROM bank_accounts a
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.customer_id = a.customer_id)
UNION ALL
SELECT 'bank_transactions', 'account_id', count(*), count(DISTINCT account_id)
FROM bank_transactions t
WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = t.account_id)
"""

CUSTOMER_ACCOUNTS_SQL = """
SELECT c.customer_id, count(DISTINCT a.account_id) AS accounts
FROM (SELECT DISTINCT customer_id FROM bank_customers WHERE customer_id IS NOT NULL) c
LEFT JOIN bank_accounts a ON a.customer_id = c.customer_id
GROUP BY c.customer_id
"""

TRANSACTIONS_WITH_ACCOUNTS_SQL = f"""
WITH types AS (
  SELECT account_id, CASE WHEN min(account_type) = max(account_type) THEN min(account_type) END AS account_type
  FROM bank_accounts WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT t.transaction_id, t.account_id, {money_sql('t.amount')} AS amount, y.account_type
FROM bank_transactions t LEFT JOIN types y ON t.account_id = y.account_id
"""

ACCOUNT_ACTIVITY_COUNTS_SQL = f"""
SELECT account_id, count(*) AS transactions,
       min({day_first_date_sql('transaction_date')}) AS first_date,
       max({day_first_date_sql('transaction_date')}) AS last_date
FROM bank_transactions GROUP BY account_id
"""

LATE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_id, batch_no, d AS transaction_date,
       CAST(CAST(received_at AS DATE) - d AS INTEGER) AS days_late
FROM (SELECT *, {day_first_date_sql('transaction_date')} AS d FROM transaction_deltas)
WHERE CAST(received_at AS DATE) - d > 30
"""

MONTHLY_TRANSACTION_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', {day_first_date_sql('transaction_date')}) AS DATE) AS month,
       translate(transaction_type, '- ', '') AS transaction_type,
       count(*) AS transactions,
       sum(CAST({money_sql('amount')} AS DOUBLE)) AS amount_total
FROM bank_transactions GROUP BY 1, 2
"""

DORMANT_ACCOUNTS_SQL = f"""
WITH t AS (SELECT account_id, {day_first_date_sql('transaction_date')} AS d FROM bank_transactions),
last AS (SELECT account_id, max(d) AS last_transaction_date FROM t WHERE account_id IS NOT NULL GROUP BY account_id),
ids AS (SELECT DISTINCT account_id FROM bank_accounts WHERE account_id IS NOT NULL)
SELECT ids.account_id, last.last_transaction_date,
       CAST((SELECT max(d) FROM t) - last.last_transaction_date AS INTEGER) AS days_inactive,
       coalesce((SELECT max(d) FROM t) - last.last_transaction_date > 365, true) AS dormant
FROM ids LEFT JOIN last ON ids.account_id = last.account_id
"""

# Rows link through their id, trimmed lower-case email and digits-only phone; a recursive
# walk over those links gives every id the smallest id it reaches.
CUSTOMER_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE keyed AS (
  SELECT row_number() OVER () AS r,
         CASE WHEN customer_id IS NOT NULL THEN 'id:' || CAST(customer_id AS VARCHAR) END AS n_id,
         CASE WHEN lower(regexp_replace(email, '^[\s\v]+|[\s\v]+$', '', 'g')) <> ''
              THEN 'email:' || lower(regexp_replace(email, '^[\s\v]+|[\s\v]+$', '', 'g')) END AS n_email,
         CASE WHEN regexp_replace(phone_number, '[^0-9]', '', 'g') <> ''
              THEN 'phone:' || regexp_replace(phone_number, '[^0-9]', '', 'g') END AS n_phone
  FROM bank_customers),
row_nodes AS (
  SELECT DISTINCT r, n FROM (
    SELECT r, n_id AS n FROM keyed UNION ALL SELECT r, n_email FROM keyed UNION ALL SELECT r, n_phone FROM keyed)
  WHERE n IS NOT NULL),
edges AS (SELECT DISTINCT a.n AS src, b.n AS dst FROM row_nodes a JOIN row_nodes b ON a.r = b.r),
walk(node, reached) AS (
  SELECT src, src FROM edges
  UNION
  SELECT w.node, e.dst FROM walk w JOIN edges e ON e.src = w.reached)
SELECT CAST(substr(node, 4) AS BIGINT) AS customer_id,
       min(CAST(substr(reached, 4) AS BIGINT)) AS cluster_id
FROM walk
WHERE node LIKE 'id:%' AND reached LIKE 'id:%'
GROUP BY node
"""

# Most held value per column among a cluster's cleaned rows, ties to the smallest.
_GOLDEN_COLUMNS = [c for c in S.CUSTOMER_COLUMNS if c != "customer_id"]
CUSTOMER_GOLDEN_RECORDS_SQL = (
    f"""
WITH clusters AS ({CUSTOMER_DUPLICATE_CLUSTERS_SQL}),
cleaned AS ({CLEAN_CUSTOMERS_SQL}),
rows AS (SELECT k.cluster_id, c.* FROM cleaned c JOIN clusters k ON c.customer_id = k.customer_id),
members AS (SELECT cluster_id, count(*) AS customers FROM clusters GROUP BY cluster_id)
SELECT m.cluster_id, m.customers, """
    + ",\n       ".join(
        f"(SELECT {c} FROM rows r WHERE r.cluster_id = m.cluster_id AND {c} IS NOT NULL "
        f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
        for c in _GOLDEN_COLUMNS
    )
    + "\nFROM members m"
)

SUSPECTED_DOUBLE_SUBMITS_SQL = f"""
SELECT account_id, transaction_type, amount, transaction_date,
       count(DISTINCT transaction_id) AS transaction_ids, count(*) AS rows
FROM ({clean_transactions_sql('bank_transactions')})
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_type IS NOT NULL
  AND amount IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT transaction_id) >= 2
"""
