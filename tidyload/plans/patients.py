"""Survival curves from the patients extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.sources.tables import read_table


def patient_survival(patients: DataFrame, last_year: int = 10, band: int = 10) -> DataFrame:
    """Share of patients alive each year after their anchor year, by year group and age band.

    ``anchor_year_group, age_from, years, patients, deaths, survival`` for every group and ``years`` from 0 to ``last_year``.
    Identical rows count once. A row whose anchor year is not a whole number is left out; a patient without a
    readable date of death is alive. Deaths are added up per group, so patients are not copied for each year.
    """
    anchor = F.regexp_extract(F.trim("anchor_year"), r"^([+-]?[0-9]{1,9})(?:\.0*)?$", 1).try_cast("int")
    died = F.year(F.try_to_date(F.regexp_extract("dod", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0), "yyyy-MM-dd"))
    rows = patients.distinct().select(
        "anchor_year_group", (F.floor(F.col("anchor_age") / band) * band).cast("int").alias("age_from"), anchor.alias("anchor"), (died - anchor).alias("lived")
    )
    years = range(last_year + 1)
    groups = rows.filter("anchor is not null").groupBy("anchor_year_group", "age_from").agg(
        F.count(F.lit(1)).alias("patients"), F.array(*[F.count_if(F.col("lived") <= y) for y in years]).alias("dead")
    )
    by_year = groups.select("anchor_year_group", "age_from", F.posexplode("dead").alias("years", "deaths"), "patients")
    return by_year.select("anchor_year_group", "age_from", "years", "patients", "deaths", (1 - F.col("deaths") / F.col("patients")).alias("survival"))


def run_patient_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survival over the ten years after the anchor year."""
    return patient_survival(read_table(spark, source_dir, "patients"))


# Reference SQL (DuckDB) for the same result, over the tables as views.
PATIENT_SURVIVAL_SQL = r"""
WITH p AS (
  SELECT anchor_year_group, CAST(floor(anchor_age / 10) * 10 AS INTEGER) AS age_from, try_cast(trim(anchor_year) AS DOUBLE) AS anchor,
         year(try_cast(regexp_extract(dod, '^\d{4}-\d{2}-\d{2}') AS DATE)) AS died
  FROM (SELECT DISTINCT * FROM patients))
SELECT anchor_year_group, age_from, CAST(y AS INTEGER) AS years, count(*) AS patients,
       count(*) FILTER (died - anchor <= y) AS deaths, 1 - count(*) FILTER (died - anchor <= y) / count(*) AS survival
FROM p, range(11) r(y) WHERE anchor = floor(anchor) GROUP BY ALL
"""
