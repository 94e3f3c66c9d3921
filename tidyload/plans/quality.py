"""The data checks a load prints, returned as one table.

Each check is taken at the same point of the cleaning as in the load:

* accounts: input rows; rows with a NULL once both dates are parsed (bad dates
  show, bad balances do not); credit_card counts before and after labelling.
* customers: rows with a NULL in the raw input; gender counts before and after
  labelling (both before deduplication); the number of whole rows occurring more
  than once after gender and age are cleaned; employment_status counts after
  deduplication, before and after filling and hyphen removal.
* transactions: rows with a NULL in the raw input; transaction_type counts
  before and after cleaning.

Columns: table_name, check_name, column_name, value, rows. Within one stage all
checks are computed in a single pass: every row emits one small record per
check, and the records are counted together with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload import schemas as S
from tidyload.functions import normalize_category, parse_date, strip_chars
from tidyload.operators.cleaning import impute_mean
from tidyload.operators.profiling import any_null
from tidyload.sources.tables import read_table


def _check(name: str, column: str | None, value: Column | None, when: Column | None = None) -> Column:
    rec = F.struct(
        F.lit(name).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
    )
    return rec if when is None else F.when(when, rec)


def _count_checks(
    spark: SparkSession, df: DataFrame, table: str, checks: list[Column], always: tuple[str, ...] = ()
) -> DataFrame:
    """Count the check records of every row in one grouped aggregation.

    ``always`` names checks without a value that must appear even when no row
    matches; a zero record for each joins the rows before the aggregation.
    """
    recs = df.select(F.explode(F.array_compact(F.array(*checks))).alias("c")).select(
        "c.check_name", "c.column_name", "c.value", F.lit(1).cast("bigint").alias("w")
    )
    if always:
        zeros = spark.createDataFrame(
            [(name, None, None, 0) for name in always],
            "check_name string, column_name string, value string, w bigint",
        )
        recs = recs.unionByName(zeros)
    return recs.groupBy("check_name", "column_name", "value").agg(
        F.sum("w").cast("bigint").alias("rows")
    ).select(F.lit(table).alias("table_name"), "check_name", "column_name", "value", "rows")


def account_checks(spark: SparkSession, accounts: DataFrame) -> DataFrame:
    parsed = accounts.withColumns({
        "open_date": parse_date("open_date"),
        "last_activity_date": parse_date("last_activity_date"),
    })
    label = normalize_category("credit_card", S.CREDIT_CARD_LABELS, S.UNKNOWN)
    return _count_checks(spark, parsed, "accounts", [
        _check("rows", None, None),
        _check("null_rows", None, None, any_null(parsed.columns)),
        _check("before", "credit_card", F.col("credit_card")),
        _check("after", "credit_card", label),
    ], always=("rows", "null_rows"))


def customer_checks(spark: SparkSession, customers: DataFrame) -> DataFrame:
    label = normalize_category("gender", S.GENDER_LABELS, S.UNKNOWN)
    raw = _count_checks(spark, customers, "customers", [
        _check("null_rows", None, None, any_null(customers.columns)),
        _check("before", "gender", F.col("gender")),
        _check("after", "gender", label),
    ], always=("null_rows",))
    cleaned = impute_mean(customers.withColumn("gender", label), "age")
    # One row per distinct whole row with its number of copies: deduplication and
    # the duplicate check come from the same aggregation.
    distinct_rows = cleaned.groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("__copies"))
    finished = strip_chars(F.coalesce(F.col("employment_status"), F.lit(S.UNKNOWN)), "-")
    deduped = _count_checks(spark, distinct_rows, "customers", [
        _check("duplicate_groups", None, None, F.col("__copies") > 1),
        _check("before", "employment_status", F.col("employment_status")),
        _check("after", "employment_status", finished),
    ], always=("duplicate_groups",))
    return raw.unionByName(deduped)


def transaction_checks(spark: SparkSession, transactions: DataFrame) -> DataFrame:
    return _count_checks(spark, transactions, "transactions", [
        _check("null_rows", None, None, any_null(transactions.columns)),
        _check("before", "transaction_type", F.col("transaction_type")),
        _check("after", "transaction_type", strip_chars("transaction_type", "- ")),
    ], always=("null_rows",))


def quality_report(spark: SparkSession, accounts: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """All checks of a load over the three raw extracts as one table."""
    return (
        account_checks(spark, accounts)
        .unionByName(customer_checks(spark, customers))
        .unionByName(transaction_checks(spark, transactions))
    )


def run_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load's checks over the base extracts in ``source_dir``."""
    return quality_report(
        spark,
        read_table(spark, source_dir, "bank_accounts").select(*S.ACCOUNT_COLUMNS),
        read_table(spark, source_dir, "bank_customers").select(*S.CUSTOMER_COLUMNS),
        read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same result, over the tables as views.

_DATE = r"CAST(try_strptime(regexp_extract({c}, '^[ \t]*(\d{{1,2}}/\d{{1,2}}/\d{{4}})(?:\D|$)', 1), '%d/%m/%Y') AS DATE)"
_ACC_NULL = " OR ".join(
    f"{c} IS NULL" for c in ["account_id", "customer_id", "account_type", "balance", "credit_card", "churn"]
) + " OR " + " OR ".join(f"{_DATE.format(c=c)} IS NULL" for c in ["open_date", "last_activity_date"])
_CUST_NULL = " OR ".join(f"{c} IS NULL" for c in S.CUSTOMER_COLUMNS)
_TXN_NULL = " OR ".join(f"{c} IS NULL" for c in S.TRANSACTION_COLUMNS)
_GENDER = ("CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male' "
           "WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END")
_CARD = ("CASE WHEN upper(credit_card) IN ('Y', 'YES') THEN 'Yes' "
         "WHEN upper(credit_card) IN ('N', 'NO') THEN 'No' ELSE 'Unknown' END")
_CUSTOMER_REST = ", ".join(c for c in S.CUSTOMER_COLUMNS if c not in ("age", "gender"))

QUALITY_REPORT_SQL = f"""
WITH cleaned AS (
  SELECT {_CUSTOMER_REST}, {_GENDER} AS gender,
         coalesce(age, (SELECT CAST(floor(avg(age) + 0.5) AS INTEGER) FROM bank_customers)) AS age
  FROM bank_customers),
grouped AS (SELECT *, count(*) AS copies FROM cleaned GROUP BY ALL)
SELECT 'accounts' AS table_name, 'rows' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
       CAST(NULL AS VARCHAR) AS value, count(*) AS rows FROM bank_accounts
UNION ALL SELECT 'accounts', 'null_rows', NULL, NULL, count(*) FILTER (WHERE {_ACC_NULL}) FROM bank_accounts
UNION ALL SELECT 'accounts', 'before', 'credit_card', credit_card, count(*) FROM bank_accounts GROUP BY credit_card
UNION ALL SELECT 'accounts', 'after', 'credit_card', {_CARD}, count(*) FROM bank_accounts GROUP BY 4
UNION ALL SELECT 'customers', 'null_rows', NULL, NULL, count(*) FILTER (WHERE {_CUST_NULL}) FROM bank_customers
UNION ALL SELECT 'customers', 'before', 'gender', gender, count(*) FROM bank_customers GROUP BY gender
UNION ALL SELECT 'customers', 'after', 'gender', {_GENDER}, count(*) FROM bank_customers GROUP BY 4
UNION ALL SELECT 'customers', 'duplicate_groups', NULL, NULL, count(*) FILTER (WHERE copies > 1) FROM grouped
UNION ALL SELECT 'customers', 'before', 'employment_status', employment_status, count(*) FROM grouped GROUP BY employment_status
UNION ALL SELECT 'customers', 'after', 'employment_status', replace(coalesce(employment_status, 'Unknown'), '-', ''), count(*)
          FROM grouped GROUP BY 4
UNION ALL SELECT 'transactions', 'null_rows', NULL, NULL, count(*) FILTER (WHERE {_TXN_NULL}) FROM bank_transactions
UNION ALL SELECT 'transactions', 'before', 'transaction_type', transaction_type, count(*) FROM bank_transactions GROUP BY transaction_type
UNION ALL SELECT 'transactions', 'after', 'transaction_type', translate(transaction_type, '- ', ''), count(*)
          FROM bank_transactions GROUP BY 4
"""
