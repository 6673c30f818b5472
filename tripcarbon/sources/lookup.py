"""The CO2 factor lookup: typed, deduplicated and, when small, broadcast."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.schema import LOOKUP_SCHEMA

log = logging.getLogger(__name__)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from Parquet, or from a CSV file with a header.

    Columns are cast to two strings and four bigints; text is kept exactly,
    so case and white space of ``vehicle_type`` are not changed.
    """
    if path.lower().endswith(".csv"):
        df = spark.read.csv(path, header=True, schema=LOOKUP_SCHEMA, enforceSchema=False)
    else:
        df = spark.read.parquet(path)
    return stage_lookup(df)


def stage_lookup(df: DataFrame) -> DataFrame:
    """The six lookup columns with fixed types; absent columns are NULL."""
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in LOOKUP_SCHEMA.fields
        ]
    )


def dedup_lookup(lookup: DataFrame) -> DataFrame:
    """One row per distinct whole row (NULLs equal); no value changes."""
    return lookup.distinct()


def load_emission_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The typed, deduplicated lookup that the factor join uses."""
    return dedup_lookup(read_lookup(spark, path))
