"""How far the values of each delta batch have drifted from the base extracts, column by column.

Values are counted per column and batch before they are compared, so the work after the first
shuffle follows the number of different values. Numbers are compared by the greatest difference
between both sides' shares of values up to any point, text by half the sum of the differences
between the shares of its values. Both lie between 0 (same distribution) and 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload import schemas as S
from tidyload.functions import normalize_category, parse_money
from tidyload.plans.cleaning import money_sql
from tidyload.session import written
from tidyload.sources.tables import read_table

COLUMN = ("entity", "column_name")
# Ranges of values that a column is cut into, so that its running sums are spread over tasks.
RANGES = 64


def count_values(base: DataFrame, deltas: DataFrame, entity: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """``entity, column_name, batch_no, number, text, n``: rows per value of each column; the base has no batch_no."""
    rows = base.withColumn("batch_no", F.lit(None).cast("int")).unionByName(deltas.withColumn("batch_no", F.col("batch_no").cast("int")))
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers]
    cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
    values = rows.select(F.lit(entity).alias("entity"), "batch_no", F.inline(F.array(*cells)))
    return values.groupBy(*COLUMN, "batch_no", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def _number_distances(values: DataFrame, totals: DataFrame) -> DataFrame:
    """Between two neighbouring values of a batch only the base's share grows, so it is enough to look at each value and just before it."""
    points = [i / RANGES for i in range(1, RANGES)]
    cuts = values.groupBy(*COLUMN).agg(F.percentile_approx("number", points, 10_000).alias("cuts"))
    # A few numbers per column. They are fetched once, since approximate percentiles may come out differently when a stage runs again.
    cuts = values.sparkSession.createDataFrame(cuts.collect(), cuts.schema)
    placed = values.join(F.broadcast(cuts), list(COLUMN)).withColumn("range", F.size(F.filter("cuts", lambda x: x < F.col("number")))).drop("cuts")
    within = placed.withColumn("base_to", F.sum("base_n").over(Window.partitionBy(*COLUMN, "range").orderBy("number")))
    own = within.select("*", F.inline("batches")).withColumn("to", F.sum("n").over(Window.partitionBy(*COLUMN, "batch_no", "range").orderBy("number")))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    base_before = placed.groupBy(*COLUMN, "range").agg(F.sum("base_n").alias("s"))
    base_before = base_before.select(*COLUMN, "range", F.coalesce(F.sum("s").over(earlier(*COLUMN)), F.lit(0)).alias("base_before"))
    before = placed.select(*COLUMN, "range", F.inline("batches")).groupBy(*COLUMN, "batch_no", "range").agg(F.sum("n").alias("s"))
    before = before.select(*COLUMN, "batch_no", "range", F.coalesce(F.sum("s").over(earlier(*COLUMN, "batch_no")), F.lit(0)).alias("before"))
    met = own.join(base_before, [*COLUMN, "range"]).join(before, [*COLUMN, "batch_no", "range"]).join(totals, [*COLUMN, "batch_no"])
    gap = lambda n, base_n: F.abs(n / F.col("known") - base_n / F.col("base_known"))
    here, there = F.col("before") + F.col("to"), F.col("base_before") + F.col("base_to")
    return met.groupBy(*COLUMN, "batch_no").agg(F.max(F.greatest(gap(here, there), gap(here - F.col("n"), there - F.col("base_n")))).alias("distance"))


def _text_distances(values: DataFrame, totals: DataFrame) -> DataFrame:
    """Values that a batch lacks add their whole share of the base: what its own values leave of 1."""
    met = values.select("*", F.inline("batches")).join(totals, [*COLUMN, "batch_no"])
    share, base_share = F.col("n") / F.col("known"), F.col("base_n") / F.col("base_known")
    return met.groupBy(*COLUMN, "batch_no").agg(((F.sum(F.abs(share - base_share)) + 1 - F.sum(base_share)) / 2).alias("distance"))


def column_drift(counts: DataFrame) -> DataFrame:
    """``entity, column_name, batch_no, base_nulls, batch_nulls, distance`` from the counts of ``count_values``.

    ``base_nulls`` and ``batch_nulls`` are the shares of rows without a value, NULL if there are no rows. ``distance``
    compares the other rows and is NULL if either side has none.
    """
    counts = written(counts, "value-counts")
    known = F.coalesce(F.sum(F.when(F.col("number").isNotNull() | F.col("text").isNotNull(), F.col("n"))), F.lit(0))
    sums = counts.groupBy(*COLUMN, "batch_no").agg(F.sum("n").alias("rows"), known.alias("known"))
    base = sums.filter("batch_no is null").select(*COLUMN, F.col("rows").alias("base_rows"), F.col("known").alias("base_known"))
    totals = sums.filter("batch_no is not null").join(base, list(COLUMN), "left")

    values = counts.filter("number is not null or text is not null").groupBy(*COLUMN, "number", "text").agg(
        F.coalesce(F.sum(F.when(F.col("batch_no").isNull(), F.col("n"))), F.lit(0)).alias("base_n"),
        F.collect_list(F.when(F.col("batch_no").isNotNull(), F.struct("batch_no", "n"))).alias("batches"),  # one entry per batch
    )
    comparable = totals.filter("known > 0 and base_known > 0").select(*COLUMN, "batch_no", "known", "base_known")
    distances = _number_distances(values.filter("number is not null"), comparable).unionByName(_text_distances(values.filter("text is not null"), comparable))
    return totals.join(distances, [*COLUMN, "batch_no"], "left").select(
        *COLUMN, "batch_no", (1 - F.col("base_known") / F.col("base_rows")).alias("base_nulls"), (1 - F.col("known") / F.col("rows")).alias("batch_nulls"), "distance"
    )


# Per entity: its tables, the columns compared as numbers and those compared as text.
COMPARED = {
    "customers": ("bank_customers", "customer_deltas", ["age", "credit_score", "tenure", "products_number", "estimated_salary"], ["country", "gender", "employment_status"]),
    "accounts": ("bank_accounts", "account_deltas", ["balance"], ["account_type", "credit_card", "churn"]),
    "transactions": ("bank_transactions", "transaction_deltas", ["amount"], ["transaction_type"]),
}


def _readable(df: DataFrame) -> DataFrame:
    """Labels and amounts as the load reads them; other columns stay raw."""
    rules = {
        "gender": normalize_category("gender", S.GENDER_LABELS, S.UNKNOWN), "credit_card": normalize_category("credit_card", S.CREDIT_CARD_LABELS, S.UNKNOWN),
        "balance": parse_money("balance"), "amount": parse_money("amount"),
    }
    return df.withColumns({c: rule for c, rule in rules.items() if c in df.columns})


def run_column_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of every delta batch of customers, accounts and transactions from its base extract."""
    counts = []
    for entity, (base, deltas, numbers, texts) in COMPARED.items():
        sides = [_readable(read_table(spark, source_dir, t).select(*numbers, *texts, *more)) for t, more in ((base, []), (deltas, ["batch_no"]))]
        counts.append(count_values(*sides, entity, numbers, texts))
    return column_drift(reduce(DataFrame.unionByName, counts))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): compares the shares at every value of either side.

_READ_SQL = {
    "gender": "CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male' WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END",
    "credit_card": "CASE WHEN upper(credit_card) IN ('Y', 'YES') THEN 'Yes' WHEN upper(credit_card) IN ('N', 'NO') THEN 'No' ELSE 'Unknown' END",
    "balance": money_sql("balance"), "amount": money_sql("amount"),
}
_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, '{c}' AS column_name, {batch} AS batch_no, "
    + (f"CAST({_READ_SQL.get(c, c)} AS DOUBLE) AS number, CAST(NULL AS VARCHAR) AS text" if c in numbers else f"CAST(NULL AS DOUBLE) AS number, {_READ_SQL.get(c, c)} AS text")
    + f" FROM {table}"
    for entity, (base, deltas, numbers, texts) in COMPARED.items() for c in numbers + texts for table, batch in ((base, "-1"), (deltas, "batch_no"))
)
COLUMN_DRIFT_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
t AS (SELECT entity, column_name, batch_no, count(*) AS n, count(number) + count(text) AS known FROM cells GROUP BY ALL),
p AS (SELECT b.entity, b.column_name, b.batch_no, b.n, b.known, o.n AS base_n, o.known AS base_known
      FROM t b LEFT JOIN t o ON b.entity = o.entity AND b.column_name = o.column_name AND o.batch_no = -1 WHERE b.batch_no != -1),
s AS (SELECT p.entity, p.column_name, p.batch_no, number, text,
             count(*) FILTER (c.batch_no != -1) / any_value(known) - count(*) FILTER (c.batch_no = -1) / any_value(base_known) AS gap
      FROM p JOIN cells c ON p.entity = c.entity AND p.column_name = c.column_name AND c.batch_no IN (-1, p.batch_no)
      WHERE known > 0 AND base_known > 0 AND (number IS NOT NULL OR text IS NOT NULL) GROUP BY ALL),
g AS (SELECT *, sum(gap) OVER (PARTITION BY entity, column_name, batch_no ORDER BY number) AS upto FROM s),
d AS (SELECT entity, column_name, batch_no, CASE WHEN count(text) > 0 THEN sum(abs(gap)) / 2 ELSE max(abs(upto)) END AS distance FROM g GROUP BY ALL)
SELECT entity, column_name, batch_no, 1 - base_known / base_n AS base_nulls, 1 - known / n AS batch_nulls, distance
FROM p LEFT JOIN d USING (entity, column_name, batch_no)
"""
