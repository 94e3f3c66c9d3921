"""The command line runs a job and writes its result as Parquet."""

from __future__ import annotations

import os
import tempfile

from oracle import assert_same_rows

from tidyload.__main__ import main
from tidyload.plans import profiles


def test_command_line_writes_job_result(spark, sf001, capsys):
    assert main(["--list"]) == 0
    assert "quality_report" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    assert main(["value_frequency_profile", sf001, out]) == 0
    assert_same_rows(spark.read.parquet(out).select("table_name", "column_name", "distinct_values", "top_value",
                                                    "top_count"), sf001, profiles.VALUE_FREQUENCY_PROFILE_SQL)
