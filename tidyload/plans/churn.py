"""Churn classifier over cleaned accounts (Spark ML), and churn rates by group.

The label comes from the raw churn flag: 'YES', 'Y', '1' mean churned and 'NO',
'N', '0' mean stayed (case ignored); anything else is unlabelled. Features come
only from the account's own cleaned columns other than churn:

* balance (0 when missing) and a missing-balance flag;
* days since the epoch of the last activity and of the opening (-1 when
  missing) and the gap between them; the trees turn absolute days into
  dormancy thresholds;
* the credit card label and the trimmed, upper-cased account type, hashed into a
  fixed number of slots.

Accounts whose id is divisible by five are held out: the model is trained on
the other labelled rows (a gradient-boosted tree ensemble, trained by Spark
across the cluster) and every held-out account gets a churn probability, the
mean over its rows when an id has several.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload import schemas as S
from tidyload.operators.joins import skew_safe_join
from tidyload.plans.cleaning import clean_accounts
from tidyload.plans.merges import UPSERT_ACCOUNTS_SQL, UPSERT_CUSTOMERS_SQL, run_upsert_accounts, run_upsert_customers
from tidyload.sources.tables import read_table

NUMERIC_FEATURES = ["balance_value", "balance_missing", "last_day", "open_day", "active_days"]
CATEGORY_FEATURES = ["card", "kind"]
CATEGORY_SLOTS = 64


def churn_label(raw: Column) -> Column:
    """1.0 for churned, 0.0 for stayed, NULL when the flag is not understood."""
    up = F.upper(raw)
    return F.when(up.isin("YES", "Y", "1"), F.lit(1.0)).when(up.isin("NO", "N", "0"), F.lit(0.0))


def churn_features(cleaned: DataFrame) -> DataFrame:
    """Feature columns of cleaned accounts, plus account_id and the label."""
    last = F.unix_date("last_activity_date")
    opened = F.unix_date("open_date")
    return cleaned.select(
        "account_id",
        churn_label(F.col("churn")).alias("label"),
        F.coalesce(F.col("balance").cast("double"), F.lit(0.0)).alias("balance_value"),
        F.col("balance").isNull().cast("double").alias("balance_missing"),
        F.coalesce(last, F.lit(-1)).cast("double").alias("last_day"),
        F.coalesce(opened, F.lit(-1)).cast("double").alias("open_day"),
        F.coalesce(last - opened, F.lit(-1)).cast("double").alias("active_days"),
        F.col("credit_card").alias("card"),
        F.coalesce(F.upper(F.trim(F.col("account_type"))), F.lit("NONE")).alias("kind"),
    )


def churn_pipeline(seed: int = 7) -> Pipeline:
    # Hashing needs no list of all categories, so a free-text account type cannot widen the features.
    hasher = FeatureHasher(inputCols=CATEGORY_FEATURES, outputCol="categories", numFeatures=CATEGORY_SLOTS)
    assembler = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "categories"], outputCol="features")
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.1, seed=seed)
    return Pipeline(stages=[hasher, assembler, model])


def held_out(account_id: Column) -> Column:
    return F.coalesce(account_id % 5 == 0, F.lit(False))


def train_churn_model(features: DataFrame) -> PipelineModel:
    """Fit on the labelled rows that are not held out."""
    train = features.filter(~held_out(F.col("account_id")) & F.col("label").isNotNull())
    return churn_pipeline().fit(train)


def score_accounts(model: PipelineModel, features: DataFrame) -> DataFrame:
    """account_id, churn_probability for every distinct non-NULL held-out account."""
    scored = model.transform(features.filter(held_out(F.col("account_id"))))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.groupBy("account_id").agg(F.avg(prob).alias("churn_probability"))


def run_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on accounts not held out and score the held-out accounts."""
    cleaned = clean_accounts(read_table(spark, source_dir, "bank_accounts").select(*S.ACCOUNT_COLUMNS))
    features = churn_features(cleaned)
    model = train_churn_model(features)
    return score_accounts(model, features)


RATE_DIMENSIONS = ("gender", "age_from", "employment_status", "credit_card")


def churn_rates(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """``grouped_by``, the dimensions, ``accounts, churned, churn_rate``: churn for every combination of dimensions, with subtotals.

    ``grouped_by`` names the dimensions that a row is grouped by, so a NULL elsewhere means all values. Accounts whose churn flag
    is not understood are left out; those without a customer in ``customers`` (one row per customer_id) have NULL dimensions.
    Accounts are counted by all dimensions first, so the subtotals add up a few groups and not the accounts again.
    """
    people = customers.select("customer_id", "gender", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from"), "employment_status")
    labelled = accounts.select("customer_id", "credit_card", churn_label(F.col("churn")).cast("int").alias("label")).filter("label is not null")
    groups = skew_safe_join(labelled, people, "customer_id").groupBy(*RATE_DIMENSIONS).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("left"))
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in RATE_DIMENSIONS])
    totals = groups.cube(*RATE_DIMENSIONS).agg(named.alias("grouped_by"), F.sum("n").alias("accounts"), F.sum("left").alias("churned"))
    return totals.filter("accounts > 0").select("grouped_by", *RATE_DIMENSIONS, "accounts", "churned", (F.col("churned") / F.col("accounts")).alias("churn_rate"))


def run_churn_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rates of the merged accounts by their customers' gender, age band and employment and by card holding."""
    return churn_rates(run_upsert_accounts(spark, source_dir), run_upsert_customers(spark, source_dir))


CHURN_RATES_SQL = f"""
WITH accounts AS ({UPSERT_ACCOUNTS_SQL}), customers AS ({UPSERT_CUSTOMERS_SQL}),
r AS (
  SELECT c.gender, CAST(floor(c.age / 10.0) * 10 AS INTEGER) AS age_from, c.employment_status, a.credit_card, upper(a.churn) IN ('YES', 'Y', '1') AS gone
  FROM accounts a LEFT JOIN customers c ON a.customer_id = c.customer_id WHERE upper(a.churn) IN ('YES', 'Y', '1', 'NO', 'N', '0'))
SELECT concat_ws(',', CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(age_from) = 0 THEN 'age_from' END,
                 CASE WHEN grouping(employment_status) = 0 THEN 'employment_status' END, CASE WHEN grouping(credit_card) = 0 THEN 'credit_card' END) AS grouped_by,
       gender, age_from, employment_status, credit_card, count(*) AS accounts, count(*) FILTER (gone) AS churned, avg(CAST(gone AS INTEGER)) AS churn_rate
FROM r GROUP BY CUBE (gender, age_from, employment_status, credit_card) HAVING count(*) > 0
"""
