"""What transactions say about accounts and customers over time.

Transactions are summed per account and day, month or period before anything else, so
the work after the first shuffle follows the number of days or months, and an account with
a tenth of all transactions is as cheap as any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload import schemas as S
from tidyload.functions import parse_date
from tidyload.operators.merging import latest_in_batch
from tidyload.plans.cleaning import CLEAN_CUSTOMERS_SQL, clean_accounts, clean_customers, clean_transactions, clean_transactions_sql, day_first_date_sql
from tidyload.plans.merges import ACCOUNT_COLS, ACCOUNT_ORDER, ACCOUNT_SOURCES_SQL, ACCOUNT_WINNER_ORDER, CUSTOMER_WINNER_ORDER
from tidyload.sources.tables import read_table

# Last day of the base extracts.
EXTRACT_END = dt.date(2024, 12, 31)


def unusual_transactions(cleaned: DataFrame, days: int = 90, times: float = 10.0, least: int = 10) -> DataFrame:
    """Cleaned transactions above ``times`` the mean amount of the same account over the ``days`` days before.

    Adds ``history_rows`` and ``history_mean``; a history of fewer than ``least`` rows flags nothing. Identical rows
    count once, and rows without account, amount or date are left out.

    The window slides over one row per account and day. Only days whose largest amount is unusual are then looked
    up in the transactions, so few rows are joined.
    """
    usable = cleaned.dropna(subset=["account_id", "amount", "transaction_date"])
    amount = F.col("amount").cast("double")
    daily = usable.distinct().groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).alias("total"), F.max(amount).alias("largest")
    )
    before = Window.partitionBy("account_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-days, -1)
    history = daily.withColumns({"history_rows": F.sum("n").over(before), "history_mean": F.sum("total").over(before) / F.sum("n").over(before)})
    suspects = history.filter((F.col("history_rows") >= least) & (F.col("largest") > times * F.col("history_mean")))
    found = usable.join(suspects.drop("n", "total", "largest"), ["account_id", "transaction_date"]).filter(amount > times * F.col("history_mean"))
    return found.select(*cleaned.columns, "history_rows", "history_mean").distinct()


def run_unusual_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base transactions over ten times their account's mean of the preceding 90 days."""
    return unusual_transactions(clean_transactions(read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS)))


def retention_cohorts(transactions: DataFrame) -> DataFrame:
    """Accounts by the month of their first transaction, and how many are active in each later month.

    ``cohort_month, months_since, cohort_accounts, active_accounts, retention``. An account is reduced to its set of
    months, combined before the shuffle and no longer than the calendar.
    """
    month = F.trunc(parse_date("transaction_date"), "month")
    dated = transactions.select("account_id", month.alias("month")).dropna()
    active = dated.groupBy("account_id").agg(F.collect_set("month").alias("months"))
    since = active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    counts = since.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_accounts"))
    # One row per cohort and month: the first of each cohort counts all its accounts.
    size = F.first("active_accounts").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("cohort_accounts", size).select(
        "cohort_month", "months_since", "cohort_accounts", "active_accounts", (F.col("active_accounts") / F.col("cohort_accounts")).alias("retention")
    )


def run_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of accounts by the month of their first base transaction."""
    return retention_cohorts(read_table(spark, source_dir, "bank_transactions"))


def customer_profiles(customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """One row per customer: details, accounts held, churn, and transactions in the ``days`` days to ``as_of`` and before those.

    Takes one row per customer and per account, and cleaned transactions, of which identical ones count once. Transactions are
    summed per account before they meet an account, and accounts per customer before they meet a customer.
    """
    age = F.datediff(F.lit(as_of), "transaction_date")
    activity = transactions.filter("account_id is not null").distinct().groupBy("account_id").agg(
        F.max("transaction_date").alias("last_transaction"),
        F.count_if((age >= 0) & (age < days)).alias("recent_transactions"),
        F.count_if((age >= days) & (age < 2 * days)).alias("earlier_transactions"),
    )
    holdings = accounts.filter("customer_id is not null").join(activity, "account_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(F.col("balance").cast("double")).alias("balance_total"),
        F.bool_or(F.col("credit_card") == "Yes").alias("has_card"),
        F.count_if(F.upper("churn").isin("YES", "Y", "1")).alias("churned_accounts"),
        F.max("last_transaction").alias("last_transaction"),
        F.sum("recent_transactions").alias("recent_transactions"),
        F.sum("earlier_transactions").alias("earlier_transactions"),
    )
    details = customers.select("customer_id", "age", "gender", "country", "credit_score")
    counts = ["accounts", "churned_accounts", "recent_transactions", "earlier_transactions"]
    return details.join(holdings, "customer_id", "left").fillna(0, counts).fillna(False, ["has_card"])


def run_customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles of all base customers as of the extracts' last day."""
    customers = clean_customers(read_table(spark, source_dir, "bank_customers").select(*S.CUSTOMER_COLUMNS))
    accounts = clean_accounts(read_table(spark, source_dir, "bank_accounts").select(*S.ACCOUNT_COLUMNS))
    transactions = clean_transactions(read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS))
    return customer_profiles(latest_in_batch(customers, "customer_id"), latest_in_batch(accounts, "account_id", ACCOUNT_ORDER), transactions, EXTRACT_END)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the tables as views.

UNUSUAL_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT DISTINCT * FROM ({clean_transactions_sql('bank_transactions')})
  WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL),
h AS (
  SELECT *, count(*) OVER w AS history_rows, avg(CAST(amount AS DOUBLE)) OVER w AS history_mean FROM t
  WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT * FROM h WHERE history_rows >= 10 AND CAST(amount AS DOUBLE) > 10 * history_mean
"""

RETENTION_COHORTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT account_id, CAST(date_trunc('month', {day_first_date_sql('transaction_date')}) AS DATE) AS month
  FROM bank_transactions WHERE account_id IS NOT NULL AND {day_first_date_sql('transaction_date')} IS NOT NULL),
c AS (SELECT account_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_accounts FROM c GROUP BY 1),
m AS (SELECT cohort_month, month, count(*) AS active_accounts FROM a JOIN c USING (account_id) GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_accounts,
       active_accounts, active_accounts / cohort_accounts AS retention
FROM m JOIN s USING (cohort_month)
"""

CUSTOMER_PROFILES_SQL = f"""
WITH {ACCOUNT_SOURCES_SQL},
a AS (SELECT {ACCOUNT_COLS} FROM src WHERE rnk = 0 AND account_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {ACCOUNT_WINNER_ORDER}) = 1),
c AS (SELECT * FROM ({CLEAN_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {CUSTOMER_WINNER_ORDER}) = 1),
t AS (SELECT a.customer_id, max(transaction_date) AS last_transaction,
             count_if(transaction_date BETWEEN '2024-10-03' AND '2024-12-31') AS recent_transactions,
             count_if(transaction_date BETWEEN '2024-07-05' AND '2024-10-02') AS earlier_transactions
      FROM (SELECT DISTINCT * FROM ({clean_transactions_sql('bank_transactions')})) x JOIN a ON a.account_id = x.account_id GROUP BY 1),
h AS (SELECT customer_id, count(*) AS accounts, sum(CAST(balance AS DOUBLE)) AS balance_total, bool_or(credit_card = 'Yes') AS has_card,
             count_if(upper(churn) IN ('YES', 'Y', '1')) AS churned_accounts
      FROM a GROUP BY 1)
SELECT c.customer_id, age, gender, country, credit_score, coalesce(accounts, 0) AS accounts, balance_total, coalesce(has_card, false) AS has_card,
       coalesce(churned_accounts, 0) AS churned_accounts, last_transaction, coalesce(recent_transactions, 0) AS recent_transactions,
       coalesce(earlier_transactions, 0) AS earlier_transactions
FROM c LEFT JOIN h ON h.customer_id = c.customer_id LEFT JOIN t ON t.customer_id = c.customer_id
"""
