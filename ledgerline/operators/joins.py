"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_zone(df: DataFrame, zones: DataFrame, entity: str = "entity", tz: str = "tz") -> DataFrame:
    """Attach each row's site time zone (``tz``) by its entity."""
    return df.join(zones.select(F.col("entity").alias(entity), F.col("timezone").alias(tz)), entity, "left")
