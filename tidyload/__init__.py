"""tidyload: profile, clean and load tables with Spark.

The library is a set of small functions over Spark DataFrames:

* ``tidyload.functions``  - Column -> Column rules (dates, money, categories, text).
* ``tidyload.operators``  - DataFrame -> DataFrame steps (profiles, cleaning, merges).
* ``tidyload.sources``    - readers for CSV, plain text, JDBC and Parquet tables.
* ``tidyload.sinks``      - writers for CSV folders, JDBC tables and catalog tables.
* ``tidyload.plans``      - whole jobs: cleaning pipelines, full and incremental loads.
* ``tidyload.streaming``  - Structured Streaming versions of the delta loads.

Everything is expressed with built-in Spark SQL expressions so Catalyst can push
filters and projections into the scans and keep the work inside generated code.
"""

__version__ = "0.1.0"
