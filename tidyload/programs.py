"""Four programs over files, started from the command line.

    python -m tidyload.programs full_load ACCOUNTS CUSTOMERS TRANSACTIONS OUTPUT_DIR --database SETTINGS
    python -m tidyload.programs incremental_load ACCOUNTS CUSTOMERS TRANSACTIONS [--batch N] --database SETTINGS
    python -m tidyload.programs word_count TEXT OUTPUT_DIR
    python -m tidyload.programs extract_columns INPUT OUTPUT_DIR

SETTINGS is a JSON file with the fields of ``JdbcConnection``: url, driver, user, password and others.
The loads print what they wrote; missing arguments end a program before it writes anything.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tidyload import schemas as S
from tidyload.plans.loads import LoadInputs, full_load, incremental_load
from tidyload.plans.outputs import extract_columns
from tidyload.plans.words import word_count_job
from tidyload.sources.jdbc import JdbcConnection


def connection(path: str) -> JdbcConnection:
    """Database settings from a JSON file."""
    with open(path, encoding="utf-8") as file:
        return JdbcConnection(**json.load(file))


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="tidyload.programs", description="Load bank extracts, count words or extract columns.")
    programs = top.add_subparsers(dest="program", required=True)
    for name in ("full_load", "incremental_load"):
        load = programs.add_parser(name)
        for target in ("accounts", "customers", "transactions"):
            load.add_argument(target, help=f"headed CSV file of {target}")
        load.add_argument("--database", required=True, type=connection, help="JSON file with the connection's settings")
    programs.choices["full_load"].add_argument("output_dir", help="new folder for the cleaned CSV files")
    programs.choices["incremental_load"].add_argument("--batch", type=int, help="number of the batch to append; without it, the files have no batch columns and are appended whole")
    count = programs.add_parser("word_count")
    count.add_argument("text", help="plain text file or folder")
    count.add_argument("output_dir", help="new folder for the counts, as Parquet")
    extract = programs.add_parser("extract_columns")
    extract.add_argument("input", help="headed CSV file of patients")
    extract.add_argument("output_dir", help="new folder for the anchor years, as CSV")
    return top


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tidyload-{args.program}").getOrCreate()
    if args.program == "word_count":
        word_count_job(spark, args.text).write.parquet(args.output_dir)
    elif args.program == "extract_columns":
        extract_columns(spark, args.input, S.PATIENTS, ["anchor_year"], args.output_dir)
    else:
        inputs = LoadInputs(args.accounts, args.customers, args.transactions)
        if args.program == "full_load":
            report = full_load(spark, inputs, args.output_dir, args.database)
        else:
            report = incremental_load(spark, inputs, args.batch, args.database)
        report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
