"""Properties of cleaning, enrichment and the series on the generated tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripcarbon.compare import diff_rows
from tripcarbon.operators.cleaning import clean, clean_trips, deduplicated_trips, rejected_trips, RULES, apply_rules
from tripcarbon.operators.enrichment import enrich
from tripcarbon.plans.scope import hourly_rollup, in_scope
from tripcarbon.plans.series import co2_monthly_series
from tripcarbon.schema import STANDARD_COLUMNS, ReportWindow, TripSources
from tripcarbon.sources.lookup import load_emission_lookup


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_is_idempotent(spark, odd_dir):
    once = clean_trips(spark, TripSources.in_folder(odd_dir))
    assert not diff_rows(rows(clean(once)), rows(once))


def test_rule_order_does_not_matter(spark, odd_dir):
    d = deduplicated_trips(spark, TripSources.in_folder(odd_dir))
    forward = apply_rules(d, RULES)
    backward = d
    for rule in reversed(RULES):
        backward = apply_rules(backward, [rule])
    assert not diff_rows(rows(forward), rows(backward))


def test_clean_and_rejected_partition_the_deduplicated_rows(spark, odd_dir):
    src = TripSources.in_folder(odd_dir)
    kept = clean_trips(spark, src)
    dropped = rejected_trips(spark, src).select(*STANDARD_COLUMNS)
    assert not diff_rows(rows(kept.unionByName(dropped)), rows(deduplicated_trips(spark, src)))


def test_enrich_keeps_row_count_with_unique_keys(spark, small_dir):
    src = TripSources.in_folder(small_dir)
    c = clean_trips(spark, src)
    lookup = load_emission_lookup(spark, src.lookup)
    keys = lookup.groupBy("vehicle_type").count()
    assert keys.filter(F.col("vehicle_type").isin("yellow_taxi", "green_taxi") & (F.col("count") > 1)).count() == 0
    assert enrich(c, lookup).count() == c.count()


def test_repeated_lookup_key_doubles_trips(spark, small_dir):
    src = TripSources.in_folder(small_dir)
    c = clean_trips(spark, src)
    lookup = load_emission_lookup(spark, src.lookup)
    extra = lookup.filter("vehicle_type = 'yellow_taxi'").withColumn("co2_grams_per_mile", F.lit(1))
    yellow = c.filter("vehicle_type = 'yellow_taxi'").count()
    assert enrich(c, lookup.unionByName(extra)).count() == c.count() + yellow


def test_series_adds_up_to_scoped_total(spark, odd_dir):
    src = TripSources.in_folder(odd_dir)
    window = ReportWindow(2015, 2024)
    scoped = in_scope(enrich(clean_trips(spark, src), load_emission_lookup(spark, src.lookup)), window)
    series = co2_monthly_series(spark, hourly_rollup(scoped), window)
    assert series.count() == 2 * 12 * 10
    total = scoped.agg(F.sum("trip_co2_kgs")).first()[0]
    assert series.agg(F.sum("total_co2_kgs")).first()[0] == pytest.approx(total, rel=1e-9)
