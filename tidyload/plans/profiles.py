"""Profiles and single-rule reports over the raw extracts.

These are the checks a load prints while it runs (row counts, rows with NULLs,
value counts before and after a rule, duplicate rows), returned as tables, plus
column profiles that a data team runs before trusting a new extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload import schemas as S
from tidyload.functions import normalize_category, parse_date, parse_money, strip_chars
from tidyload.operators import profiling as P
from tidyload.operators.cleaning import fill_constant, impute_mean, rounded_mean
from tidyload.plans.cleaning import day_first_date_sql, money_sql
from tidyload.sources.tables import read_table

# The raw inputs of a load, in the order they are reported.
RAW_TABLES = (
    "bank_customers", "customer_deltas", "bank_accounts", "account_deltas",
    "bank_transactions", "transaction_deltas", "patients", "note_lines",
)

# Column names of the raw inputs as stored, used to spell out reference SQL.
RAW_TABLE_COLUMNS = {
    "bank_customers": S.CUSTOMER_COLUMNS,
    "customer_deltas": [*S.CUSTOMER_COLUMNS, *S.BATCH_COLUMNS],
    "bank_accounts": S.ACCOUNT_COLUMNS,
    "account_deltas": [*S.ACCOUNT_COLUMNS, *S.BATCH_COLUMNS],
    "bank_transactions": S.TRANSACTION_COLUMNS,
    "transaction_deltas": [*S.TRANSACTION_COLUMNS, *S.BATCH_COLUMNS],
    "patients": S.PATIENTS.fieldNames(),
    "note_lines": ["line_id", "line_text"],
}


def _tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def run_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """table_name, rows for each raw input."""
    return P.table_row_counts(_tables(spark, source_dir, RAW_TABLES))


def run_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """table_name, column_name, rows, nulls for every column of every raw input."""
    return P.null_profile(_tables(spark, source_dir, RAW_TABLES))


def run_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw transaction_type; NULL is its own group."""
    return P.value_counts(read_table(spark, source_dir, "bank_transactions"), "transaction_type")


def run_rows_with_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer rows with at least one NULL column."""
    return P.rows_with_nulls(read_table(spark, source_dir, "bank_customers").select(*S.CUSTOMER_COLUMNS))


def run_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole raw customer rows occurring more than once, with their count."""
    return P.duplicate_report(read_table(spark, source_dir, "bank_customers").select(*S.CUSTOMER_COLUMNS))


def run_drop_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct whole raw transaction row once."""
    return read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS).dropDuplicates()


def run_duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account ids held by two or more raw rows: rows and distinct whole rows."""
    return P.duplicate_key_report(read_table(spark, source_dir, "bank_accounts").select(*S.ACCOUNT_COLUMNS), "account_id")


def run_value_frequency_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct count and most frequent value of every text column of accounts and customers."""
    return P.value_frequency_profile(spark, _tables(spark, source_dir, ["bank_accounts", "bank_customers"]))


def run_approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of every column of accounts and transactions."""
    return P.approx_distinct_profile(spark, _tables(spark, source_dir, ["bank_accounts", "bank_transactions"]))


def run_approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated 1st..99th percentiles of parsed transaction amounts."""
    amounts = read_table(spark, source_dir, "bank_transactions").select(parse_money("amount").alias("amount"))
    q = P.approx_quantiles(amounts, "amount")
    return q.select("percentile", F.col("value").cast("float").alias("amount"))


def run_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw transactions ordered by all columns, NULLs last (a top-k, not a sort)."""
    df = read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS)
    return P.preview(df, n, S.TRANSACTION_COLUMNS)


def run_parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """account_id with both account dates parsed day-first."""
    df = read_table(spark, source_dir, "bank_accounts")
    return df.select("account_id", parse_date("open_date").alias("open_date"),
                     parse_date("last_activity_date").alias("last_activity_date"))


def run_parse_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """transaction_id with the amount parsed by the digits-and-points rule."""
    df = read_table(spark, source_dir, "bank_transactions")
    return df.select("transaction_id", parse_money("amount").alias("amount"))


def category_label_counts(df: DataFrame, col: str, labels) -> DataFrame:
    """column_name, raw_value, label, rows per distinct raw value (NULL included)."""
    counts = df.groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.lit(col).alias("column_name"), "raw_value",
        normalize_category("raw_value", labels, S.UNKNOWN).alias("label"), "rows",
    )


def run_normalize_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw credit card flags and gender spellings with their labels and row counts."""
    cards = category_label_counts(read_table(spark, source_dir, "bank_accounts"), "credit_card", S.CREDIT_CARD_LABELS)
    genders = category_label_counts(read_table(spark, source_dir, "bank_customers"), "gender", S.GENDER_LABELS)
    return cards.unionByName(genders)


def run_strip_chars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw transaction types, their hyphen- and space-free form, and row counts.

    Rows are counted per raw value first, so the rule runs once per distinct value.
    """
    df = read_table(spark, source_dir, "bank_transactions")
    counts = df.groupBy(F.col("transaction_type").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_value", strip_chars("raw_value", "- ").alias("stripped"), "rows")


def run_fill_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """customer_id with NULL employment_status replaced by 'Unknown'."""
    df = read_table(spark, source_dir, "bank_customers").select("customer_id", "employment_status")
    return fill_constant(df, S.UNKNOWN, ["employment_status"])


def run_impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """customer_id with NULL ages replaced by the rounded mean age."""
    return impute_mean(read_table(spark, source_dir, "bank_customers").select("customer_id", "age"), "age")


def run_rounded_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rounded mean customer age used for imputation."""
    return rounded_mean(read_table(spark, source_dir, "bank_customers"), "age", "mean_age")


def batch_profile(df: DataFrame, key: str, batch_col: str = "batch_no", arrived_col: str = "received_at") -> DataFrame:
    """Per delta batch: arrival time, rows, repeated rows (copies beyond the first) and rows without key.

    Rows are first counted per distinct whole row and batch, so exact repeats fold
    map-side; the batch totals are then summed from those counts.
    """
    entity = [c for c in df.columns if c not in (batch_col, arrived_col)]
    per_row = df.groupBy(*entity, batch_col).agg(
        F.count(F.lit(1)).alias("__n"), F.max(arrived_col).alias("__at")
    )
    return per_row.groupBy(batch_col).agg(
        F.max("__at").alias(arrived_col),
        F.sum("__n").cast("bigint").alias("rows"),
        F.sum(F.col("__n") - 1).cast("bigint").alias("repeated_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("__n")).otherwise(0)).cast("bigint").alias("null_key_rows"),
    )


DELTA_TABLE_KEYS = {"account_deltas": "account_id", "customer_deltas": "customer_id", "transaction_deltas": "transaction_id"}


def run_delta_batch_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, exact repeats and rows without key of every arriving batch of the three delta tables."""
    parts = []
    for table, key in DELTA_TABLE_KEYS.items():
        prof = batch_profile(read_table(spark, source_dir, table), key)
        parts.append(prof.select(F.lit(table).alias("table_name"), F.col("batch_no").cast("int").alias("batch_no"),
                                 "received_at", "rows", "repeated_rows", "null_key_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the tables as views.

ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_TABLES
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls FROM {t}"
    for t in RAW_TABLES for c in RAW_TABLE_COLUMNS[t]
)

VALUE_COUNTS_SQL = "SELECT transaction_type AS value, count(*) AS count FROM bank_transactions GROUP BY 1"

ROWS_WITH_NULLS_SQL = "SELECT * FROM bank_customers WHERE " + " OR ".join(f"{c} IS NULL" for c in S.CUSTOMER_COLUMNS)

DUPLICATE_REPORT_SQL = "SELECT *, count(*) AS count FROM bank_customers GROUP BY ALL HAVING count(*) > 1"

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM bank_transactions"

DUPLICATE_KEY_REPORT_SQL = """
SELECT account_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_accounts b WHERE b.account_id = a.account_id)) AS distinct_rows
FROM bank_accounts a WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) >= 2
"""


def _frequency_sql(table: str, col: str) -> str:
    top = f"SELECT {col} AS v, count(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
        f"(SELECT count(DISTINCT {col}) FROM {table}) AS distinct_values, "
        f"(SELECT v FROM ({top})) AS top_value, coalesce((SELECT n FROM ({top})), 0) AS top_count"
    )


VALUE_FREQUENCY_PROFILE_SQL = "\nUNION ALL\n".join(
    [_frequency_sql("bank_accounts", f.name) for f in S.ACCOUNTS.fields if f.dataType.typeName() == "string"]
    + [_frequency_sql("bank_customers", f.name) for f in S.CUSTOMERS.fields if f.dataType.typeName() == "string"]
)

PREVIEW_SQL = (
    "SELECT * FROM bank_transactions ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in S.TRANSACTION_COLUMNS)
    + " LIMIT 20"
)

PARSE_DATES_SQL = (
    f"SELECT account_id, {day_first_date_sql('open_date')} AS open_date, "
    f"{day_first_date_sql('last_activity_date')} AS last_activity_date FROM bank_accounts"
)

PARSE_MONEY_SQL = f"SELECT transaction_id, {money_sql('amount')} AS amount FROM bank_transactions"

NORMALIZE_CATEGORIES_SQL = """
SELECT 'credit_card' AS column_name, credit_card AS raw_value,
       CASE WHEN upper(credit_card) IN ('Y', 'YES') THEN 'Yes'
            WHEN upper(credit_card) IN ('N', 'NO') THEN 'No' ELSE 'Unknown' END AS label,
       count(*) AS rows
FROM bank_accounts GROUP BY credit_card
UNION ALL
SELECT 'gender', gender,
       CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END,
       count(*)
FROM bank_customers GROUP BY gender
"""

STRIP_CHARS_SQL = (
    "SELECT transaction_type AS raw_value, translate(transaction_type, '- ', '') AS stripped, "
    "count(*) AS rows FROM bank_transactions GROUP BY transaction_type"
)

FILL_CONSTANT_SQL = "SELECT customer_id, coalesce(employment_status, 'Unknown') AS employment_status FROM bank_customers"

IMPUTE_MEAN_SQL = (
    "SELECT customer_id, coalesce(age, (SELECT CAST(floor(avg(age) + 0.5) AS INTEGER) FROM bank_customers)) AS age "
    "FROM bank_customers"
)

ROUNDED_MEAN_SQL = "SELECT CAST(floor(avg(age) + 0.5) AS INTEGER) AS mean_age FROM bank_customers"


def _batch_profile_sql(table: str, key: str, cols: list[str]) -> str:
    entity = ", ".join(cols)
    return (
        f"SELECT '{table}' AS table_name, CAST(batch_no AS INTEGER) AS batch_no, max(arrived) AS received_at, "
        f"sum(n) AS rows, sum(n - 1) AS repeated_rows, sum(CASE WHEN {key} IS NULL THEN n ELSE 0 END) AS null_key_rows "
        f"FROM (SELECT {entity}, batch_no, count(*) AS n, max(received_at) AS arrived FROM {table} "
        f"GROUP BY {entity}, batch_no) GROUP BY batch_no"
    )


DELTA_BATCH_PROFILE_SQL = "\nUNION ALL\n".join([
    _batch_profile_sql("account_deltas", "account_id", S.ACCOUNT_COLUMNS),
    _batch_profile_sql("customer_deltas", "customer_id", S.CUSTOMER_COLUMNS),
    _batch_profile_sql("transaction_deltas", "transaction_id", S.TRANSACTION_COLUMNS),
])
