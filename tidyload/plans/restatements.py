"""How late and corrected transactions change the totals of past months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload import schemas as S
from tidyload.functions import parse_date, parse_money, strip_chars
from tidyload.plans.cleaning import day_first_date_sql
from tidyload.sources.tables import read_table

# Of several rows for one transaction in one batch the greatest counts, compared in this order.
VERSION = ("transaction_date", "amount", "account_id", "transaction_type")


def restated_monthly_totals(rows: DataFrame) -> DataFrame:
    """``batch_no, month, transactions, amount_total, amount_change`` for every month that a batch changes.

    ``rows`` holds the raw transactions of all batches with their ``batch_no``. After each batch a transaction counts
    once, as its latest batch has it; without a date it belongs to no month, and rows without transaction_id are left out.

    No batch is totalled anew. Each new version of a transaction adds to its month and takes its predecessor out of
    the month that had it. These changes are summed per batch and month and then carried forward.
    """
    cleaned = rows.filter("transaction_id is not null").select(
        "transaction_id", "batch_no", "account_id", parse_date("transaction_date").alias("transaction_date"),
        parse_money("amount", "decimal(38,2)").alias("amount"), strip_chars("transaction_type", "- ").alias("transaction_type"),
    )
    versions = cleaned.groupBy("transaction_id", "batch_no").agg(F.max(F.struct(*VERSION)).alias("v"))
    brief = versions.select("transaction_id", "batch_no", F.struct(F.trunc("v.transaction_date", "month").alias("month"), "v.amount").alias("new"))
    replaced = F.lag("new").over(Window.partitionBy("transaction_id").orderBy("batch_no"))
    step = lambda version, sign: F.struct(
        version["month"].alias("month"), F.lit(sign).alias("n"), (F.coalesce(version["amount"], F.lit(0)) * sign).cast("decimal(38,2)").alias("amount")
    )
    steps = brief.withColumn("old", replaced).select("batch_no", F.inline(F.array(step(F.col("new"), 1), step(F.col("old"), -1))))
    changes = steps.filter("month is not null").groupBy("batch_no", "month").agg(
        F.sum("n").alias("n"), F.sum("amount").cast("decimal(38,2)").alias("amount_change")
    )
    so_far = Window.partitionBy("month").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    return changes.filter("n != 0 or amount_change != 0").select(
        "batch_no", "month", F.sum("n").over(so_far).alias("transactions"),
        F.sum("amount_change").over(so_far).cast("decimal(38,2)").alias("amount_total"), "amount_change",
    )


def run_restated_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals of the base transactions (batch 0) and how each delta batch restates them."""
    base = read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS, F.lit(0).alias("batch_no"))
    deltas = read_table(spark, source_dir, "transaction_deltas").select(*S.TRANSACTION_COLUMNS, F.col("batch_no").cast("int"))
    return restated_monthly_totals(base.unionByName(deltas))


# Totals every month anew after every batch and compares neighbouring batches.
RESTATED_MONTHLY_TOTALS_SQL = f"""
WITH raw AS (
  SELECT {", ".join(S.TRANSACTION_COLUMNS)}, 0 AS batch_no FROM bank_transactions UNION ALL
  SELECT {", ".join(S.TRANSACTION_COLUMNS)}, batch_no FROM transaction_deltas),
src AS (
  SELECT transaction_id, batch_no, account_id, translate(transaction_type, '- ', '') AS kind, {day_first_date_sql("transaction_date")} AS day,
         try_cast(regexp_replace(amount, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS amount
  FROM raw WHERE transaction_id IS NOT NULL),
b AS (SELECT DISTINCT batch_no AS after FROM src),
state AS (
  SELECT after, day, amount, row_number() OVER (PARTITION BY after, transaction_id ORDER BY batch_no DESC, day DESC NULLS LAST,
         amount DESC NULLS LAST, account_id DESC NULLS LAST, kind DESC NULLS LAST) AS place
  FROM b JOIN src ON batch_no <= after),
m AS (SELECT after, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n, coalesce(sum(amount), 0) AS total
      FROM state WHERE place = 1 AND day IS NOT NULL GROUP BY ALL),
every AS (SELECT after, month, coalesce(n, 0) AS n, coalesce(total, 0) AS total
          FROM (SELECT after, month FROM b, (SELECT DISTINCT month FROM m)) LEFT JOIN m USING (after, month)),
c AS (SELECT *, lag(n, 1, 0) OVER w AS n_before, lag(total, 1, 0) OVER w AS total_before FROM every WINDOW w AS (PARTITION BY month ORDER BY after))
SELECT after AS batch_no, month, n AS transactions, total AS amount_total, total - total_before AS amount_change
FROM c WHERE n != n_before OR total != total_before
"""
