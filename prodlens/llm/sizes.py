"""Choose how many parts to deal data into from how much there is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parts_for(rows: DataFrame, text: str = "text", part_bytes: int = 16 << 20) -> int:
    """Parts of about ``part_bytes`` of text each, at least one for every shuffle partition.

    The number grows with the data, so what one task holds does not.
    """
    size = rows.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")).cast("long"))).first()[0] or 0
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // part_bytes), 1)
