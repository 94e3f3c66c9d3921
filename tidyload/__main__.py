"""Run one job from the command line and write its result as Parquet.

    python -m tidyload JOB SOURCE_DIR OUTPUT_DIR
    spark-submit --py-files tidyload.zip tidyload/__main__.py JOB SOURCE_DIR OUTPUT_DIR

SOURCE_DIR holds the extracts as Parquet tables; OUTPUT_DIR must not exist yet.
``python -m tidyload --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidyload.plans import activity, churn, cleaning, history, ledger, merges, outputs, patients, profiles, quality, relations, words

JOBS = {
    "clean_accounts": cleaning.run_clean_accounts,
    "clean_customers": cleaning.run_clean_customers,
    "clean_transactions": cleaning.run_clean_transactions,
    "clean_customer_deltas": cleaning.run_clean_customer_deltas,
    "quality_report": quality.run_quality_report,
    "row_count": profiles.run_row_count,
    "null_profile": profiles.run_null_profile,
    "value_frequency_profile": profiles.run_value_frequency_profile,
    "approx_distinct_profile": profiles.run_approx_distinct_profile,
    "approx_amount_quantiles": profiles.run_approx_amount_quantiles,
    "duplicate_report": profiles.run_duplicate_report,
    "duplicate_key_report": profiles.run_duplicate_key_report,
    "delta_batch_profile": profiles.run_delta_batch_profile,
    "word_count": words.run_word_count,
    "top_words": words.run_top_words,
    "orphan_references": relations.run_orphan_references,
    "customer_accounts": relations.run_customer_accounts,
    "transactions_with_accounts": relations.run_transactions_with_accounts,
    "account_activity_counts": relations.run_account_activity_counts,
    "late_transactions": relations.run_late_transactions,
    "monthly_transaction_totals": relations.run_monthly_transaction_totals,
    "dormant_accounts": relations.run_dormant_accounts,
    "customer_duplicate_clusters": relations.run_customer_duplicate_clusters,
    "customer_golden_records": relations.run_customer_golden_records,
    "suspected_double_submits": relations.run_suspected_double_submits,
    "upsert_accounts": merges.run_upsert_accounts,
    "upsert_customers": merges.run_upsert_customers,
    "merge_new_transactions": merges.run_merge_new_transactions,
    "delta_change_summary": merges.run_delta_change_summary,
    "combine_batches": merges.run_combine_batches,
    "unusual_transactions": activity.run_unusual_transactions,
    "retention_cohorts": activity.run_retention_cohorts,
    "customer_profiles": activity.run_customer_profiles,
    "account_history": history.run_account_history,
    "account_statements": ledger.run_account_statements,
    "balance_reconciliation": ledger.run_balance_reconciliation,
    "note_keywords": words.run_note_keywords,
    "patient_survival": patients.run_patient_survival,
    "quarantine_transactions": outputs.run_quarantine_transactions,
    "churn_model": churn.run_churn_model,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidyload", description="Run one tidyload job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.source_dir and args.output_dir):
        parser.error("JOB, SOURCE_DIR and OUTPUT_DIR are required")
    spark = SparkSession.builder.appName(f"tidyload-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.source_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
