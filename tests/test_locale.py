"""Words are lower-cased alike under every locale of the JVM."""

from __future__ import annotations

import os
import subprocess
import sys

CODE = """
from pyspark.sql import SparkSession
from tidyload.operators.text import word_count
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.driver.extraJavaOptions", "-Duser.language=tr -Duser.country=TR").getOrCreate())
rows = word_count(spark.createDataFrame([("TITLE I\\u0130\\u00c9 \\u03a3\\u0391\\u03a3",)], "t string"), "t").collect()
print("WORDS", ascii(sorted(r["word"] for r in rows)))
"""


def test_turkish_locale():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", CODE], cwd=root, env=dict(os.environ, PYTHONPATH=root), capture_output=True, text=True, timeout=300)
    words = sorted(["title", "ii̇é", "σας"])
    assert f"WORDS {ascii(words)}" in out.stdout, out.stderr[-500:]
