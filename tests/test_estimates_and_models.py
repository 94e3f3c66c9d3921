"""Approximate profiles within their stated error, and the churn model's held-out accuracy."""

from __future__ import annotations

import duckdb
from oracle import duckdb_frame
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidyload.plans.churn import churn_label, run_churn_model
from tidyload.plans.profiles import run_approx_amount_quantiles, run_approx_distinct_profile


def test_approx_distinct_within_five_percent(spark, sf01):
    got = {(r.table_name, r.column_name): r.distinct_estimate for r in run_approx_distinct_profile(spark, sf01).collect()}
    assert len(got) == 13
    for (table, column), estimate in got.items():
        exact = duckdb.sql(f"SELECT count(DISTINCT {column}) FROM '{sf01}/{table}.parquet'").fetchall()[0][0]
        assert abs(estimate - exact) <= 0.05 * exact, (table, column, estimate, exact)


def test_approx_quantiles_rank_error(spark, sf01):
    amounts = duckdb_frame(sf01, "SELECT try_cast(regexp_replace(amount, '[^0-9.]', '', 'g') AS FLOAT) AS a "
                                 "FROM bank_transactions WHERE a IS NOT NULL")["a"].sort_values().tolist()
    n = len(amounts)
    for r in run_approx_amount_quantiles(spark, sf01).collect():
        target = r.percentile / 100 * n
        ranks = [i + 1 for i, v in enumerate(amounts) if v == r.amount]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= 0.01 * n, r


def test_churn_model_held_out_auc(spark, sf01):
    scores = run_churn_model(spark, sf01)
    assert scores.filter((F.col("account_id") % 5 != 0) | F.col("account_id").isNull()).count() == 0
    assert scores.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    raw = spark.read.parquet(f"{sf01}/bank_accounts.parquet")
    labels = raw.select("account_id", churn_label(F.col("churn")).alias("label")).filter(
        (F.col("account_id") % 5 == 0) & F.col("label").isNotNull()
    )
    joined = labels.join(scores, "account_id")
    assert joined.count() == labels.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.75
