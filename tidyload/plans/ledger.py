"""Account balances checked against the general ledger; monthly statements and overdrafts from it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.functions import parse_date
from tidyload.plans.cleaning import day_first_date_sql
from tidyload.sources import read_table


def reconcile_balances(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """``account_id, opened, balance, ledger_total, difference`` for every account.

    ``balance`` is the signed decimal in the account's rows, NULL if they hold none or several;
    ``ledger_total`` adds money in and subtracts money out since the account opened, entries sent twice
    counting once. Entries are summed per account and day before they meet the accounts, so an account that
    holds a tenth of the ledger joins as a few thousand rows.
    """
    amount = F.regexp_replace("balance", "[^0-9.]", "").try_cast("decimal(38,2)")
    signed = F.when(F.col("balance").rlike("[-(]"), -amount).otherwise(amount)
    known = accounts.filter("account_id is not null").groupBy("account_id").agg(
        F.min(parse_date("open_date")).alias("opened"), F.min(signed).alias("low"), F.max(signed).alias("high")
    )
    known = known.select("account_id", "opened", F.when(F.col("low") == F.col("high"), F.col("low")).alias("balance"))
    sign = F.when(F.col("direction") == "C", 1).when(F.col("direction") == "D", -1)
    days = entries.distinct().groupBy("account_id", "booked_on").agg(F.sum(sign * F.col("value_pence")).alias("pence"))
    counted = F.col("opened").isNull() | (F.col("booked_on") >= F.col("opened"))
    total = (F.coalesce(F.sum(F.when(counted, F.col("pence"))), F.lit(0)).cast("decimal(36,0)") / 100).cast("decimal(38,2)")
    return (
        known.join(days, "account_id", "left").groupBy("account_id", "opened", "balance").agg(total.alias("ledger_total"))
        .withColumn("difference", (F.col("balance") - F.col("ledger_total")).cast("decimal(38,2)"))
    )


def run_balance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's balance against its ledger entries since it opened."""
    return reconcile_balances(read_table(spark, source_dir, "bank_accounts"), read_table(spark, source_dir, "ledger_entries"))


BALANCE_RECONCILIATION_SQL = f"""
WITH a AS (
  SELECT account_id, {day_first_date_sql('open_date')} AS opened,
         try_cast(regexp_replace(balance, '[^0-9.]', '', 'g') AS DECIMAL(38,2))
           * CASE WHEN balance LIKE '%-%' OR balance LIKE '%(%' THEN -1 ELSE 1 END AS amount
  FROM bank_accounts WHERE account_id IS NOT NULL),
k AS (SELECT account_id, min(opened) AS opened, CASE WHEN count(DISTINCT amount) = 1 THEN min(amount) END AS balance
      FROM a GROUP BY account_id),
e AS (SELECT DISTINCT * FROM ledger_entries),
t AS (SELECT k.account_id, sum(CASE direction WHEN 'C' THEN value_pence WHEN 'D' THEN -value_pence END) AS pence
      FROM k JOIN e ON k.account_id = e.account_id AND (k.opened IS NULL OR e.booked_on >= k.opened) GROUP BY k.account_id)
SELECT k.account_id, k.opened, CAST(k.balance AS DECIMAL(38,2)) AS balance,
       CAST(CAST(coalesce(t.pence, 0) AS DECIMAL(30,2)) / 100 AS DECIMAL(38,2)) AS ledger_total,
       CAST(k.balance AS DECIMAL(38,2)) - CAST(CAST(coalesce(t.pence, 0) AS DECIMAL(30,2)) / 100 AS DECIMAL(38,2)) AS difference
FROM k LEFT JOIN t ON k.account_id = t.account_id
"""


def account_statements(entries: DataFrame) -> DataFrame:
    """Monthly statements: ``account_id, currency, month, opening_balance, money_in, money_out, closing_balance``.

    Entries sent twice count once; entries without account, day, currency or amount, or with a direction other
    than C and D, are left out. Entries are summed per month first, so the balances carried from month to
    month run over an account's months, however many entries it has. Currencies are never added together.
    """
    usable = entries.distinct().filter("direction in ('C', 'D')").dropna(subset=["account_id", "booked_on", "currency", "amount_minor"])
    minor = F.col("amount_minor").cast("decimal(20,0)")
    months = usable.groupBy("account_id", "currency", F.trunc("booked_on", "month").alias("month")).agg(
        *[F.coalesce(F.sum(F.when(F.col("direction") == side, minor)), F.lit(0)).cast("decimal(34,0)").alias(name) for side, name in (("C", "money_in"), ("D", "money_out"))]
    )
    so_far = Window.partitionBy("account_id", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("money_in") - F.col("money_out")).over(so_far).cast("decimal(36,0)")
    rows = months.withColumn("closing_balance", closing).withColumn("opening_balance", F.expr("closing_balance - money_in + money_out"))
    money = [(F.col(c).cast("decimal(36,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)").alias(c) for c in ("opening_balance", "money_in", "money_out", "closing_balance")]
    return rows.select("account_id", "currency", "month", *money)


def run_account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly statements of every account and currency in the ledger."""
    return account_statements(read_table(spark, source_dir, "ledger_entries"))


ACCOUNT_STATEMENTS_SQL = """
WITH m AS (
  SELECT account_id, currency, CAST(date_trunc('month', booked_on) AS DATE) AS month,
         sum(CASE WHEN direction = 'C' THEN amount_minor ELSE 0 END) AS i, sum(CASE WHEN direction = 'D' THEN amount_minor ELSE 0 END) AS o
  FROM (SELECT DISTINCT * FROM ledger_entries)
  WHERE direction IN ('C', 'D') AND account_id IS NOT NULL AND currency IS NOT NULL AND booked_on IS NOT NULL AND amount_minor IS NOT NULL
  GROUP BY ALL),
c AS (SELECT *, sum(i - o) OVER (PARTITION BY account_id, currency ORDER BY month) AS closing FROM m)
SELECT account_id, currency, month, CAST((closing - i + o) AS DECIMAL(30,2)) / 100 AS opening_balance, CAST(i AS DECIMAL(30,2)) / 100 AS money_in,
       CAST(o AS DECIMAL(30,2)) / 100 AS money_out, CAST(closing AS DECIMAL(30,2)) / 100 AS closing_balance
FROM c
"""


def overdraft_periods(entries: DataFrame) -> DataFrame:
    """``account_id, from_date, to_date, days, lowest_balance, still_open``: unbroken runs of days with a balance below zero.

    Entries sent twice count once; entries without account, day or amount, or with a direction other than C and D,
    are left out. A balance holds until the account's next entry, at most to the ledger's last day, where a
    period still below zero stays open. Entries are summed per day first, so an account's windows run over
    its days with entries, however many entries those have.
    """
    usable = entries.distinct().filter("direction in ('C', 'D')").dropna(subset=["account_id", "booked_on", "value_pence"])
    pence = F.col("value_pence").cast("decimal(20,0)")
    daily = usable.groupBy("account_id", "booked_on").agg(F.sum(F.when(F.col("direction") == "C", pence).otherwise(-pence)).alias("net"))
    days = Window.partitionBy("account_id").orderBy("booked_on")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    balances = daily.select(
        "account_id", "booked_on", F.sum("net").over(so_far).cast("decimal(36,0)").alias("balance"), F.lead("booked_on").over(days).alias("next")
    )
    # Days below zero follow each other unless a day at or above zero lies between, so the count of those numbers the periods.
    periods = balances.withColumn("period", F.count_if(F.col("balance") >= 0).over(so_far)).filter("balance < 0").groupBy("account_id", "period").agg(
        F.min("booked_on").alias("from_date"), F.max(F.coalesce(F.date_sub("next", 1), F.lit(dt.date.max))).alias("until"), F.min("balance").alias("lowest")
    )
    last = usable.agg(F.max("booked_on")).scalar()
    return periods.withColumn("to_date", F.least("until", last)).select(
        "account_id", "from_date", "to_date", (F.date_diff("to_date", "from_date") + 1).alias("days"),
        (F.col("lowest") * F.lit(Decimal("0.01"))).cast("decimal(38,2)").alias("lowest_balance"), (F.col("to_date") == last).alias("still_open"),
    )


def run_overdraft_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every overdraft of every account in the ledger."""
    return overdraft_periods(read_table(spark, source_dir, "ledger_entries"))


# The balance of every single day, without the shortcut over days that have no entries.
OVERDRAFT_PERIODS_SQL = """
WITH e AS (
  SELECT account_id, booked_on, sum(CASE direction WHEN 'C' THEN value_pence ELSE -value_pence END) AS net
  FROM (SELECT DISTINCT * FROM ledger_entries)
  WHERE direction IN ('C', 'D') AND account_id IS NOT NULL AND booked_on IS NOT NULL AND value_pence IS NOT NULL GROUP BY ALL),
l AS (SELECT max(booked_on) AS last FROM e),
a AS (SELECT account_id, min(booked_on) AS first FROM e GROUP BY account_id),
d AS (SELECT account_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM a, l),
b AS (SELECT d.account_id, day, sum(coalesce(net, 0)) OVER (PARTITION BY d.account_id ORDER BY day) AS balance
      FROM d LEFT JOIN e ON d.account_id = e.account_id AND day = booked_on),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS run FROM b WHERE balance < 0)
SELECT account_id, min(day) AS from_date, max(day) AS to_date, count(*) AS days,
       CAST(min(balance) AS DECIMAL(30,2)) / 100 AS lowest_balance, max(day) = (SELECT last FROM l) AS still_open
FROM r GROUP BY account_id, run
"""
