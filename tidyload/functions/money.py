"""Money text to numbers.

The load's rule deletes every character except ASCII digits and ``.`` and reads
what is left as a number. That drops currency symbols and thousands commas, but
also the sign (``-£20.00`` and ``(£20.00)`` both give 20.0) and joins the digits
around a decimal comma (``12,50`` gives 1250.0). It is kept as the default
because stored tables were built with it; ``keep_sign=True`` keeps a leading
minus or parentheses as a negative sign for callers that need a real ledger.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyload.functions._util import as_column


def parse_money(col: Column | str, dtype: str = "float", keep_sign: bool = False) -> Column:
    """Keep digits and points, then cast to ``dtype``; NULL when nothing numeric is left."""
    c = as_column(col)
    value = F.regexp_replace(c, r"[^0-9.]", "").try_cast(dtype)
    if not keep_sign:
        return value
    negative = F.trim(c).startswith("-") | F.trim(c).rlike(r"^\(.*\)$")
    return F.when(negative, -value).otherwise(value)
