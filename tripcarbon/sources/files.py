"""Monthly file bookkeeping: load status, files to reload and late rows per file.

Trip rows are counted per ``source_file`` with one map-side-combined
aggregation (a file holding a third of all rows still sends one partial
count per task), then joined to the small grid of expected files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.schema import COLOURS, ReportWindow


def expected_files(spark: SparkSession, window: ReportWindow, colours: tuple[str, ...] = COLOURS) -> DataFrame:
    """One row per colour, year and month of the window with its expected file name."""
    return (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(c) for c in colours])).alias("taxi_color"))
        .select("*", F.explode(F.sequence(F.lit(window.first), F.lit(window.last))).alias("file_year"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("file_month"))
        .withColumn(
            "file_name",
            F.format_string("%s_tripdata_%04d-%02d.parquet", F.col("taxi_color"), F.col("file_year"), F.col("file_month")),
        )
    )


def rows_per_file(raw: DataFrame) -> DataFrame:
    """Raw rows per source file, repeats counted."""
    return raw.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))


def publications_per_file(trip_files: DataFrame) -> DataFrame:
    """Publications and the latest publication time per file name."""
    return trip_files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("publications"), F.max("published_at").alias("last_published_at")
    )


def file_status(expected: DataFrame, rows: DataFrame, pubs: DataFrame) -> DataFrame:
    """Status per expected file: 'loaded' with rows, 'empty' if published without rows, else 'missing'."""
    # rows and pubs are keyed by file name; the expected grid bounds the result to 12 per colour-year.
    j = expected.join(rows, "file_name", "left").join(pubs, "file_name", "left")
    n = F.coalesce("rows", F.lit(0)).cast("bigint")
    p = F.coalesce("publications", F.lit(0)).cast("bigint")
    status = F.when(n > 0, "loaded").when(p > 0, "empty").otherwise("missing")
    return j.select(
        "taxi_color",
        F.col("file_year").cast("int").alias("file_year"),
        F.col("file_month").cast("int").alias("file_month"),
        status.alias("status"),
        n.alias("rows"),
        p.alias("publications"),
        "last_published_at",
    )


def load_file_status(spark: SparkSession, raw: DataFrame, trip_files: DataFrame, window: ReportWindow) -> DataFrame:
    """Load status, raw row count and publications of every expected monthly file."""
    return file_status(expected_files(spark, window), rows_per_file(raw), publications_per_file(trip_files))


def latest_publications(trip_files: DataFrame) -> DataFrame:
    """Per file name: the latest publication (ties on time: larger delivery id) and the publication count."""
    latest = F.max_by(
        F.struct("delivery_id", "published_at", "byte_size"), F.struct("published_at", "delivery_id")
    )
    return trip_files.groupBy("file_name").agg(
        latest.alias("l"), F.count(F.lit(1)).cast("bigint").alias("times_published")
    ).select("file_name", "l.delivery_id", "l.published_at", "l.byte_size", "times_published")


def files_to_reload(trip_files: DataFrame, checkpoint: Column) -> DataFrame:
    """Files whose latest publication is strictly after ``checkpoint``."""
    return latest_publications(trip_files).filter(F.col("published_at") > checkpoint)


def late_rows_by_file(raw: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per source file: rows, and those with no pickup, a pickup in another month, or outside the span."""
    p = F.col("pickup_ts")
    y, m = F.year(p), F.month(p)
    other = p.isNotNull() & ((y != F.col("source_year")) | (m != F.col("source_month")))
    outside = p.isNotNull() & ((y < first_year) | (y > last_year))
    return raw.groupBy("source_file", "vehicle_type", "source_year", "source_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p.isNull()).alias("null_pickup"),
        F.count_if(F.coalesce(other, F.lit(False))).alias("other_month"),
        F.count_if(outside).alias("outside_span"),
    )


def reconcile_file_rows(raw: DataFrame, trip_files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Rows loaded per monthly file against the rows that its latest publication declares.

    'unlisted' files have no publication, 'undeclared' ones no complete
    declaration; the others are 'complete', 'short' or in 'surplus'.
    """
    stated = F.when(F.count("declared_rows") == F.count(F.lit(1)), F.sum("declared_rows"))
    declared = manifests.groupBy("delivery_id").agg(stated.alias("declared_rows"))
    published = latest_publications(trip_files).select("file_name", "delivery_id").join(declared, "delivery_id", "left")
    joined = rows_per_file(raw).join(published, "file_name", "full_outer").withColumn("loaded_rows", F.coalesce("rows", F.lit(0)))
    difference = F.col("loaded_rows") - F.col("declared_rows")
    status = (
        F.when(F.col("delivery_id").isNull(), "unlisted").when(F.col("declared_rows").isNull(), "undeclared")
        .when(difference == 0, "complete").when(difference < 0, "short").otherwise("surplus")
    )
    return joined.select("file_name", "delivery_id", "declared_rows", "loaded_rows", difference.alias("difference"), status.alias("status"))
