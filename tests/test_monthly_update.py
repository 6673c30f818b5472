"""The monthly run: late trips, repeats, emptied files, a stop midway, and runs without new files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables import FILES_SCHEMA, green_row, ts, write_inputs, yellow_row
from tripcarbon.compare import diff_rows
from tripcarbon.operators.cleaning import clean_trips
from tripcarbon.operators.enrichment import enrich
from tripcarbon.plans import updates
from tripcarbon.plans.reports import emissions_report
from tripcarbon.plans.scope import in_scope
from tripcarbon.schema import FACT_SCHEMA, ReportWindow, TripSources
from tripcarbon.sources.lookup import load_emission_lookup
from tripcarbon.sources.tables import read_table
from tripcarbon.sources.trips import raw_trips

WINDOW = ReportWindow(2023, 2024)


def _trip(maker, day: str, source: str, miles: float = 10.0) -> dict:
    return maker(f"{day} 08:00:00", f"{day} 08:30:00", miles=miles, source=source)


@pytest.fixture
def state(spark, scratch_dir):
    """Tables built from January and a green file; February arrives later, and the green file comes again without rows."""
    january, february = "yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-02.parquet"
    green = "green_tripdata_2023-05.parquet"
    yellow = [_trip(yellow_row, "2024-01-05", january), _trip(yellow_row, "2024-01-06", january)]
    yellow += [
        _trip(yellow_row, "2024-02-03", february),
        _trip(yellow_row, "2024-01-05", february),  # a repeat of a stored trip
        _trip(yellow_row, "2024-01-20", february, miles=5.0),  # a late trip
    ]
    publications = [
        (1, january, "yellow", 2024, 1, ts("2024-02-10"), 1),
        (2, february, "yellow", 2024, 2, ts("2024-03-10"), 1),
        (3, green, "green", 2023, 5, ts("2023-06-10"), 1),
        (4, green, "green", 2023, 5, ts("2024-03-09"), 1),
    ]
    files = [dict(zip(FILES_SCHEMA.names, p)) for p in publications]
    src, out = TripSources.in_folder(scratch_dir), f"{scratch_dir}/state"
    write_inputs(scratch_dir, yellow, [_trip(green_row, "2023-05-01", green)], files=files)
    before = raw_trips(spark, src).where(F.col("source_file") != february)
    updates.first_load(spark, before, src, out, ts("2024-03-01"), WINDOW)
    write_inputs(scratch_dir, yellow, [], files=files)
    return src, out


def _changed(df) -> dict:
    rows = df.collect()
    assert len(rows) == 2 * 2 * 12
    return {tuple(r)[:3]: pytest.approx(tuple(r)[3:]) for r in rows if r.trips_before or r.trips_after}


#: Trips and kilograms before and after, at the test lookup's 380 and 350 g a mile.
WANT = {
    ("yellow_taxi", 2024, 1): (2, 7.6, 3, 9.5),
    ("yellow_taxi", 2024, 2): (0, 0.0, 1, 3.8),
    ("green_taxi", 2023, 5): (1, 3.5, 0, 0.0),
}


def _check_tables(spark, src, out) -> None:
    facts = enrich(clean_trips(spark, src), load_emission_lookup(spark, src.lookup))
    stored = read_table(spark, f"{out}/fact", FACT_SCHEMA)
    assert not diff_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in facts.collect()])


def test_update_and_run_without_new_files(spark, state):
    src, out = state
    assert _changed(updates.monthly_update(spark, src, out, WINDOW)) == WANT
    _check_tables(spark, src, out)
    scoped = in_scope(read_table(spark, f"{out}/fact", FACT_SCHEMA), WINDOW)
    report = spark.read.parquet(f"{out}/report")
    assert not diff_rows([tuple(r) for r in report.collect()], [tuple(r) for r in emissions_report(spark, scoped, WINDOW).collect()], rel=1e-9)
    again = _changed(updates.monthly_update(spark, src, out, WINDOW))
    assert again == {k: (*v[2:], *v[2:]) for k, v in WANT.items() if v[2]}


def test_facts_of_other_years_are_not_read(spark, state, monkeypatch):
    """Without the stored facts of 2023, a run that takes in a file of 2024 gives the same totals."""
    src, out = state
    monkeypatch.setattr(updates, "reload_files", lambda *args, load=updates.reload_files: [f for f in load(*args) if f.file_name.startswith("yellow")])
    others = [p for p in spark.read.parquet(f"{out}/fact").inputFiles() if "source_year=2023" in p]
    for path in others:
        with open(path.removeprefix("file://"), "wb") as damaged:
            damaged.write(b"made unreadable for the test")
    assert others
    changed = _changed(updates.monthly_update(spark, src, out, WINDOW))
    assert changed == WANT | {("green_taxi", 2023, 5): (1, 3.5, 1, 3.5)}


@pytest.mark.parametrize("stop_at", ["_rebuild", "_report", "save_checkpoint"])
def test_stopped_run_starts_again(spark, state, monkeypatch, stop_at):
    src, out = state

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(updates, stop_at, stop)
        updates.monthly_update(spark, src, out, WINDOW)
    assert _changed(updates.monthly_update(spark, src, out, WINDOW)) == WANT
    _check_tables(spark, src, out)


def test_needs_a_first_load(spark, scratch_dir):
    with pytest.raises(ValueError, match="first_load"):
        updates.monthly_update(spark, TripSources.in_folder(scratch_dir), f"{scratch_dir}/none")
