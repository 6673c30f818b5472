"""Deduplication and the four validity rules, plus the quarantine of rejected trips.

Each rule is defined once, as the condition a row must meet to be kept, and
serves the filter, the quarantine reason and the audit count alike. Rules run
after deduplication; because the deduplication key holds every column the
rules read, Catalyst moves the filters below the aggregate and into the
scans, so the shuffle only carries rows that survive.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.functions.columns import duration_in_range, duration_seconds
from tripcarbon.schema import MAX_TRIP_MILES, TRIP_KEY, TripSources
from tripcarbon.sources.trips import absent_columns, fleet_sources, standardized_trips

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A validity rule: its name, the columns it reads and its keep condition."""

    name: str
    columns: tuple[str, ...]
    keep: Callable[[], Column]

    def applies_to(self, df: DataFrame) -> bool:
        return all(c in df.columns for c in self.columns)

    def fails(self) -> Column:
        """True when the row is removed by this rule (a NULL outcome fails)."""
        return ~F.coalesce(self.keep(), F.lit(False))


def _passengers() -> Column:
    return F.col("passenger_count") > 0


def _distance_min() -> Column:
    d = F.col("trip_distance_mi")
    return (d > 0) & ~F.isnan(d)


def _distance_max() -> Column:
    d = F.col("trip_distance_mi")
    return d.isNull() | (d <= MAX_TRIP_MILES)


def _duration() -> Column:
    return duration_in_range(duration_seconds())


# The rules in the order they are applied and reported.
PASSENGERS = Rule("passengers", ("passenger_count",), _passengers)
DISTANCE_MIN = Rule("distance_min", ("trip_distance_mi",), _distance_min)
DISTANCE_MAX = Rule("distance_max", ("trip_distance_mi",), _distance_max)
DURATION = Rule("duration", ("pickup_ts", "dropoff_ts"), _duration)
RULES: tuple[Rule, ...] = (PASSENGERS, DISTANCE_MIN, DISTANCE_MAX, DURATION)


def applicable(df: DataFrame, rules: Iterable[Rule]) -> list[Rule]:
    """The rules whose columns exist; a rule without its column is skipped with a warning."""
    out = []
    for rule in rules:
        if rule.applies_to(df):
            out.append(rule)
        else:
            log.warning("skipping rule %s: column(s) %s absent", rule.name, ", ".join(rule.columns))
    return out


def rules_for(absent: Mapping[str, Iterable[str]], rules: Iterable[Rule] = RULES) -> list[Rule]:
    """The rules, each without the fleets whose files lack a column that it reads.

    Such a fleet's column is NULL in every row, so the rule would remove the
    whole fleet. ``absent`` names the missing columns per fleet.
    """
    out = []
    for rule in rules:
        exempt = [fleet for fleet, missing in absent.items() if set(missing) & set(rule.columns)]
        if exempt:
            log.warning("skipping rule %s for %s: column(s) %s absent", rule.name, ", ".join(exempt), ", ".join(rule.columns))
            rule = replace(rule, keep=lambda keep=rule.keep, fleets=exempt: F.col("vehicle_type").isin(fleets) | keep())
        out.append(rule)
    return out


def source_rules(spark: SparkSession, sources: TripSources) -> list[Rule]:
    """The rules as they apply to the columns that ``sources`` have."""
    return rules_for(absent_columns(fleet_sources(spark, sources)))


def apply_rules(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Keep the rows that pass every applicable rule, as one fused filter."""
    conds = [r.keep() for r in applicable(df, rules)]
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return df.filter(cond)


def rejection_reason(df: DataFrame, rules: Sequence[Rule] = RULES) -> Column:
    """Name of the first applicable rule a row fails, NULL when it passes all."""
    reason: Column | None = None
    for rule in applicable(df, rules):
        reason = F.when(rule.fails(), F.lit(rule.name)) if reason is None else reason.when(rule.fails(), F.lit(rule.name))
    return reason if reason is not None else F.lit(None).cast("string")


def dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs compare equal.

    ``distinct`` aggregates map-side before the shuffle, so a trip repeated
    many times, even one third of all rows, reaches the exchange at most once
    per input partition.
    """
    return df.distinct()


def deduplicated_trips(spark: SparkSession, sources: TripSources) -> DataFrame:
    """Standardized trips, one row per distinct trip within fleet and file year."""
    return dedup(standardized_trips(spark, sources))


def clean(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Deduplicate, then keep rows that pass the rules."""
    return apply_rules(dedup(df), rules)


def clean_trips(spark: SparkSession, sources: TripSources) -> DataFrame:
    """Cleaned trips of both fleets in the standard schema."""
    return clean(standardized_trips(spark, sources), source_rules(spark, sources))


def screen(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Deduplicated rows with a ``reason`` column: the first failed rule, NULL if kept."""
    d = dedup(df)
    return d.withColumn("reason", rejection_reason(d, rules))


def rejected(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Deduplicated rows that cleaning removes, each with its first failed rule."""
    return screen(df, rules).filter(F.col("reason").isNotNull())


def rejected_trips(spark: SparkSession, sources: TripSources) -> DataFrame:
    """Quarantined trips of both fleets, standard columns plus ``reason``."""
    return rejected(standardized_trips(spark, sources), source_rules(spark, sources))


def rejected_by_reason(rejected_df: DataFrame) -> DataFrame:
    """Rejected trips per fleet, file year and first failed rule: where cleaning loses rows."""
    return rejected_df.groupBy("vehicle_type", "source_year", "reason").agg(F.count(F.lit(1)).alias("trips"))


def cross_year_copies(clean_df: DataFrame) -> DataFrame:
    """Cleaned trips kept more than once because they arrived in files of several years.

    Groups by fleet and the four trip columns (NULLs equal). After cleaning a
    group holds at most one row per file year, so the year set per group is
    bounded by the number of years.
    """
    key = ["vehicle_type", *TRIP_KEY]
    return (
        clean_df.groupBy(*key)
        .agg(
            F.size(F.collect_set("source_year")).cast("bigint").alias("source_years"),
            F.min("source_year").alias("first_source_year"),
            F.max("source_year").alias("last_source_year"),
        )
        .filter(F.col("source_years") > 1)
    )
