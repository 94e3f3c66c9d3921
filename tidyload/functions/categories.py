"""Map raw category spellings to fixed labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyload.functions._util import as_column


def normalize_category(
    col: Column | str,
    labels: Mapping[str, Iterable[str]],
    default: str = "Unknown",
) -> Column:
    """Label a value by its upper-cased form; everything unmatched (NULL included) gets ``default``.

    ``labels`` maps each label to the upper-case spellings that stand for it. The
    value is not trimmed, so ``' Y'`` is not ``'Y'``; the result is never NULL.
    """
    upper = F.upper(as_column(col))
    result = None
    for label, spellings in labels.items():
        cond = upper.isin(list(spellings))
        result = F.when(cond, F.lit(label)) if result is None else result.when(cond, F.lit(label))
    if result is None:
        return F.lit(default)
    return result.otherwise(F.lit(default))
