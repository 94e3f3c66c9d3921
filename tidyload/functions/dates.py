"""Day-first date parsing.

Extract dates are mostly ``dd/MM/yyyy`` but arrive with one-digit days and
months, leading blanks, a trailing time, or in other layouts altogether. The
rule accepts optional leading spaces or tabs, then ``d/M/yyyy`` with a
four-digit year, followed by the end of the text or any non-digit. Everything
else, and every impossible calendar day, becomes NULL instead of raising, so a
single bad value never fails a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyload.functions._util import as_column

# Leading blanks, then day/month/four-digit year, then end of text or a non-digit.
DAY_FIRST_DATE_PATTERN = r"^[ \t]*(\d{1,2}/\d{1,2}/\d{4})(?:\D|$)"


def parse_date(col: Column | str) -> Column:
    """Parse a day-first date text into a DateType column; NULL where it is no such date."""
    core = F.regexp_extract(as_column(col), DAY_FIRST_DATE_PATTERN, 1)
    return F.try_to_date(core, "d/M/yyyy")
