"""Text normalisation shared by the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c) -> Column:
    """Trimmed, lower-cased text (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def norm_or_unknown(c) -> Column:
    """Trimmed, lower-cased text with NULL as 'unknown'."""
    return F.coalesce(norm(c), F.lit("unknown"))


def safe_div(num, den) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
