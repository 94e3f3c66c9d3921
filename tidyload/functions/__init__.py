"""Column -> Column cleaning rules, all built from Spark SQL expressions."""

from tidyload.functions.categories import normalize_category
from tidyload.functions.dates import DAY_FIRST_DATE_PATTERN, parse_date
from tidyload.functions.money import parse_money
from tidyload.functions.strings import digits_only, strip_chars, trimmed_lower

__all__ = [
    "DAY_FIRST_DATE_PATTERN",
    "digits_only",
    "normalize_category",
    "parse_date",
    "parse_money",
    "strip_chars",
    "trimmed_lower",
]
