"""Physical plans: no Python evaluation, no shuffle in row-wise cleaning, pruned scans,
and partial aggregation before every shuffle of the skewed transaction key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidyload.operators.joins import hot_keys, skew_safe_join
from tidyload.operators.relations import single_value_per_key
from tidyload.plans import cleaning, profiles, quality, relations
from tidyload.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cleaning.run_clean_accounts, cleaning.run_clean_transactions, profiles.run_parse_money])
def test_row_wise_jobs_do_not_shuffle(spark, sf01, job):
    assert "Exchange" not in plan(job(spark, sf01))


@pytest.mark.parametrize("job", [
    cleaning.run_clean_customers, profiles.run_null_profile, profiles.run_value_frequency_profile,
    quality.run_quality_report, relations.run_transactions_with_accounts,
    relations.run_account_activity_counts,
])
def test_no_python_evaluation(spark, sf01, job):
    p = plan(job(spark, sf01))
    assert "Python" not in p and "ArrowEval" not in p


def test_scan_reads_only_needed_columns(spark, sf01):
    p = plan(profiles.run_parse_money(spark, sf01))
    assert "ReadSchema: struct<transaction_id:bigint,amount:string>" in p


def test_skewed_key_is_aggregated_map_side(spark, sf01):
    df = relations.run_account_activity_counts(spark, sf01)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("HashAggregate") >= 2 and "partial_count" in p


def test_orphan_check_aggregates_before_join(spark, sf01):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = relations.run_orphan_references(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_count" in p and "LeftAnti" in p


def test_hot_account_is_spread_over_many_tasks(spark, sf01):
    """With broadcasting off, the clearing account's rows meet their lookup row in many partitions."""
    transactions = read_table(spark, sf01, "bank_transactions")
    top = transactions.groupBy("account_id").count().orderBy(F.desc("count")).first()["account_id"]
    assert top in hot_keys(transactions, "account_id")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lookup = single_value_per_key(read_table(spark, sf01, "bank_accounts"), "account_id", "account_type")
        joined = skew_safe_join(transactions.select("transaction_id", "account_id"), lookup, "account_id",
                                broadcast_rows=0)
        parts = joined.filter(F.col("account_id") == top).select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1


def test_double_submits_hold_no_file_split_in_memory(spark, sf01):
    """Rows are dealt over the shuffle partitions before any grouping, which would fold next to nothing."""
    before, _, scan = plan(relations.run_suspected_double_submits(spark, sf01)).partition("REPARTITION_BY_NUM")
    assert "HashAggregate" in before and "Scan" in scan and "Aggregate" not in scan
