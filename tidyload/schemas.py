"""Declared schemas of the bank extracts and the category mappings used to clean them.

Extract files carry no type information, so every reader applies one of these
schemas, matching columns by position. Money and dates stay text in the raw
schemas; the cleaning plans turn them into floats and dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
}


def schema(*fields: tuple[str, str]) -> T.StructType:
    """Build a StructType of nullable fields from (name, type name) pairs."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


CUSTOMERS = schema(
    ("customer_id", "bigint"), ("name", "string"), ("age", "int"), ("address", "string"),
    ("postcode", "string"), ("phone_number", "string"), ("email", "string"),
    ("credit_score", "int"), ("tenure", "int"), ("country", "string"), ("gender", "string"),
    ("products_number", "int"), ("employment_status", "string"), ("estimated_salary", "float"),
)
ACCOUNTS = schema(
    ("account_id", "bigint"), ("customer_id", "bigint"), ("account_type", "string"),
    ("balance", "string"), ("open_date", "string"), ("last_activity_date", "string"),
    ("credit_card", "string"), ("churn", "string"),
)
TRANSACTIONS = schema(
    ("transaction_id", "bigint"), ("account_id", "bigint"), ("transaction_type", "string"),
    ("amount", "string"), ("transaction_date", "string"),
)
PATIENTS = schema(
    ("subject_id", "bigint"), ("gender", "string"), ("anchor_age", "int"),
    ("anchor_year", "string"), ("anchor_year_group", "string"), ("dod", "string"),
)

CLEAN_CUSTOMERS = CUSTOMERS
CLEAN_ACCOUNTS = schema(
    ("account_id", "bigint"), ("customer_id", "bigint"), ("account_type", "string"),
    ("balance", "float"), ("open_date", "date"), ("last_activity_date", "date"),
    ("credit_card", "string"), ("churn", "string"),
)
CLEAN_TRANSACTIONS = schema(
    ("transaction_id", "bigint"), ("account_id", "bigint"), ("transaction_type", "string"),
    ("amount", "float"), ("transaction_date", "date"),
)

# Columns that every delta file adds after the entity's own columns.
BATCH_COLUMNS = ("batch_no", "received_at")

CUSTOMER_COLUMNS = CUSTOMERS.fieldNames()
ACCOUNT_COLUMNS = ACCOUNTS.fieldNames()
TRANSACTION_COLUMNS = TRANSACTIONS.fieldNames()

# Labels for the credit card flag: label -> upper-cased raw spellings; anything else is 'Unknown'.
CREDIT_CARD_LABELS = {"Yes": ("Y", "YES"), "No": ("N", "NO")}
# Labels for gender: label -> upper-cased raw spellings; anything else is 'Unknown'.
GENDER_LABELS = {"Male": ("M", "MALE"), "Female": ("F", "FEMALE")}
UNKNOWN = "Unknown"
