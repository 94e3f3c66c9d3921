"""Cleaning pipelines for the three bank extracts.

The step order is part of the result and follows the load that built the
stored tables:

* accounts: both dates parsed day-first, the credit card flag labelled
  Yes / No / Unknown, the balance parsed as a float. Row for row, no shuffle.
* customers: gender labelled, NULL age set to the rounded mean of all input
  ages (repeats included, before deduplication), whole-row duplicates removed,
  then NULL employment status set to 'Unknown' and hyphens removed. Because the
  last step follows deduplication, 'Self-Employed' and 'SelfEmployed' rows both
  survive and the output may hold identical rows; customer_id need not be unique.
* transactions: the date parsed day-first, the amount parsed as a float, and
  hyphens and spaces removed from the type. Row for row, no shuffle.

Delta files are cleaned each on their own: a batch has its own mean age and its
own deduplication, so stored base + deltas need not equal one cleaning of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyload import schemas as S
from tidyload.functions import normalize_category, parse_date, parse_money, strip_chars
from tidyload.operators.cleaning import fill_constant, impute_mean, impute_mean_by
from tidyload.sources.tables import read_table


def clean_accounts(df: DataFrame) -> DataFrame:
    """Parse open_date and last_activity_date, label credit_card, parse balance; columns keep their places."""
    return df.withColumns({
        "open_date": parse_date("open_date"),
        "last_activity_date": parse_date("last_activity_date"),
        "credit_card": normalize_category("credit_card", S.CREDIT_CARD_LABELS, S.UNKNOWN),
        "balance": parse_money("balance", "float"),
    })


def _finish_customers(df: DataFrame) -> DataFrame:
    filled = fill_constant(df, S.UNKNOWN, ["employment_status"])
    return filled.withColumn("employment_status", strip_chars("employment_status", "-"))


def clean_customers(df: DataFrame) -> DataFrame:
    """Gender label -> mean age -> drop whole-row duplicates -> fill and de-hyphenate employment status."""
    labelled = df.withColumn("gender", normalize_category("gender", S.GENDER_LABELS, S.UNKNOWN))
    imputed = impute_mean(labelled, "age")
    return _finish_customers(imputed.dropDuplicates())


def clean_customers_per_batch(df: DataFrame, batch_col: str = "batch_no") -> DataFrame:
    """``clean_customers`` applied to each batch on its own; the batch column is kept last.

    Each batch gets its own mean age and duplicates are removed only within a
    batch, all in one job: the means are one row per batch joined back, and
    deduplication groups by the whole row plus the batch number.
    """
    cols = [c for c in S.CUSTOMER_COLUMNS]
    labelled = df.select(*cols, batch_col).withColumn(
        "gender", normalize_category("gender", S.GENDER_LABELS, S.UNKNOWN)
    )
    imputed = impute_mean_by(labelled, "age", [batch_col])
    return _finish_customers(imputed.dropDuplicates()).select(*cols, batch_col)


def clean_transactions(df: DataFrame) -> DataFrame:
    """Parse transaction_date and amount, remove '-' and ' ' from transaction_type."""
    return df.withColumns({
        "transaction_date": parse_date("transaction_date"),
        "amount": parse_money("amount", "float"),
        "transaction_type": strip_chars("transaction_type", "- "),
    })


def drop_batch_columns(df: DataFrame) -> DataFrame:
    return df.drop(*S.BATCH_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet extracts.


def run_clean_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned bank_accounts, one row per input row."""
    return clean_accounts(read_table(spark, source_dir, "bank_accounts").select(*S.ACCOUNT_COLUMNS))


def run_clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned bank_customers."""
    return clean_customers(read_table(spark, source_dir, "bank_customers").select(*S.CUSTOMER_COLUMNS))


def run_clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned bank_transactions, one row per input row."""
    return clean_transactions(read_table(spark, source_dir, "bank_transactions").select(*S.TRANSACTION_COLUMNS))


def run_clean_customer_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer delta batch cleaned on its own: the 14 columns, then batch_no."""
    return clean_customers_per_batch(read_table(spark, source_dir, "customer_deltas"), "batch_no")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the tables as views.

DAY_FIRST_DATE_SQL = (
    r"CAST(try_strptime(regexp_extract({c}, '^[ \t]*(\d{{1,2}}/\d{{1,2}}/\d{{4}})(?:\D|$)', 1), "
    r"'%d/%m/%Y') AS DATE)"
)
MONEY_SQL = r"try_cast(regexp_replace({c}, '[^0-9.]', '', 'g') AS FLOAT)"


def day_first_date_sql(c: str) -> str:
    return DAY_FIRST_DATE_SQL.format(c=c)


def money_sql(c: str) -> str:
    return MONEY_SQL.format(c=c)


def clean_accounts_sql(table: str = "bank_accounts", extra: str = "") -> str:
    """SELECT cleaning ``table`` as clean_accounts does; ``extra`` appends more output columns."""
    return f"""
SELECT account_id, customer_id, account_type,
       {money_sql('balance')} AS balance,
       {day_first_date_sql('open_date')} AS open_date,
       {day_first_date_sql('last_activity_date')} AS last_activity_date,
       CASE WHEN upper(credit_card) IN ('Y', 'YES') THEN 'Yes'
            WHEN upper(credit_card) IN ('N', 'NO') THEN 'No' ELSE 'Unknown' END AS credit_card,
       churn{extra}
FROM {table}
"""


def clean_transactions_sql(table: str = "bank_transactions", extra: str = "") -> str:
    """SELECT cleaning ``table`` as clean_transactions does; ``extra`` appends more output columns."""
    return f"""
SELECT transaction_id, account_id,
       translate(transaction_type, '- ', '') AS transaction_type,
       {money_sql('amount')} AS amount,
       {day_first_date_sql('transaction_date')} AS transaction_date{extra}
FROM {table}
"""


CLEAN_ACCOUNTS_SQL = clean_accounts_sql()
CLEAN_TRANSACTIONS_SQL = clean_transactions_sql()

CLEAN_CUSTOMERS_SQL = """
WITH labelled AS (
  SELECT customer_id, name,
         coalesce(age, (SELECT CAST(floor(avg(age) + 0.5) AS INTEGER) FROM bank_customers)) AS age,
         address, postcode, phone_number, email, credit_score, tenure, country,
         CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male'
              WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS gender,
         products_number, employment_status, estimated_salary
  FROM bank_customers),
deduplicated AS (SELECT DISTINCT * FROM labelled)
SELECT customer_id, name, age, address, postcode, phone_number, email, credit_score, tenure,
       country, gender, products_number,
       replace(coalesce(employment_status, 'Unknown'), '-', '') AS employment_status,
       estimated_salary
FROM deduplicated
"""

CLEAN_CUSTOMER_DELTAS_SQL = """
WITH means AS (
  SELECT batch_no, CAST(floor(avg(age) + 0.5) AS INTEGER) AS mean_age
  FROM customer_deltas GROUP BY batch_no),
labelled AS (
  SELECT customer_id, name, coalesce(age, m.mean_age) AS age,
         address, postcode, phone_number, email, credit_score, tenure, country,
         CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male'
              WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS gender,
         products_number, employment_status, estimated_salary, d.batch_no
  FROM customer_deltas d JOIN means m ON d.batch_no = m.batch_no),
deduplicated AS (SELECT DISTINCT * FROM labelled)
SELECT customer_id, name, age, address, postcode, phone_number, email, credit_score, tenure,
       country, gender, products_number,
       replace(coalesce(employment_status, 'Unknown'), '-', '') AS employment_status,
       estimated_salary, batch_no
FROM deduplicated
"""
