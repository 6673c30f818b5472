"""Column expressions shared by the text operators."""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcarbon.sources.tables import new_run_folder

#: Runs of white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
#: Everything in ASCII but digits and lower-case letters; other characters belong to words.
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column, separators: str = SPACES) -> Column:
    """The words of a text in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage, so lost executors cost no recomputation, and gives the
    planner the true size of the table.
    """
    path = f"{new_run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    It does so once the driver has dropped all references to a step, which a
    driver with memory to spare may put off for half an hour, while disks fill up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def schema_of(df: DataFrame, carried: str, added: str) -> T.StructType:
    """The schema of column ``carried`` of ``df``, followed by the ``added`` columns."""
    return T.StructType([df.schema[carried], *T.StructType.fromDDL(added)])


def mark_known(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``df`` plus ``known``: false only where ``column`` is certainly not in the one column of ``ids``.

    A broadcast bit table of fixed size, two megabytes of bits, tells them
    apart, so rows with large columns need no shuffle just to be left out.
    """
    slot = lambda c: F.xxhash64(c).bitwiseAND((1 << 24) - 1)
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), slot(c).bitwiseAND(63).cast("int"))
    own = F.col(ids.columns[0])
    table = ids.groupBy(F.shiftright(slot(own), 6).alias("word")).agg(F.bit_or(bit(own)).alias("bits"))
    marked = df.join(F.broadcast(table), F.shiftright(slot(F.col(column)), 6) == F.col("word"), "left")
    known = F.coalesce(F.col("bits").bitwiseAND(bit(F.col(column))) != 0, F.lit(False))
    return marked.withColumn("known", known).drop("word", "bits")


def leave_out(df: DataFrame, column: str, dropped: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is not in the one column of ``dropped``, of the same name.

    Rows that go are never shuffled with their other columns, nor are those
    that certainly stay. The few that the bit table can't tell from dropped
    ones are found by ``column`` alone and only then moved.
    """
    marked = mark_known(df, column, dropped)
    stays, unsure = marked.where("not known").drop("known"), marked.where("known").drop("known")
    spared = unsure.select(column).join(dropped, column, "left_anti")
    unsure = mark_known(unsure, column, spared).where("known").drop("known")
    return stays.union(unsure.join(dropped, column, "left_anti").select(stays.columns))


def without(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not in the one column of ``dropped``.

    Rows are told apart by a key that follows from their content, so nothing
    has to be stored beside them.
    """
    return leave_out(docs.select(F.struct("*").alias("doc"), key.alias("key")), "key", dropped.toDF("key")).select("doc.*")
