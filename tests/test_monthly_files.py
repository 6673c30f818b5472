"""Monthly file folders: schema drift, reordered and extra columns, junk and missing files."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tables import YELLOW_SCHEMA, yellow_row
from tripcarbon.schema import RAW_COLUMNS, RAW_SCHEMA, ReportWindow
from tripcarbon.sources import monthly
from tripcarbon.sources.monthly import read_monthly_folder
from tripcarbon.sources.tables import read_table


def _month(m: int, n: int):
    return [yellow_row(f"2024-{m:02d}-0{1 + i} 10:00:00", f"2024-{m:02d}-0{1 + i} 10:20:00", passengers=float(1 + i), miles=2.0 + i,
                       source=f"yellow_tripdata_2024-{m:02d}.parquet") for i in range(n)]


def test_drifting_months_load_and_report_status(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "yellow")
    os.makedirs(folder)
    # January: passenger_count stored as bigint.
    jan = pa.Table.from_pylist(_month(1, 3), schema=YELLOW_SCHEMA)
    jan = jan.set_column(jan.schema.get_field_index("passenger_count"), "passenger_count",
                         pa.array([1, 2, 3], pa.int64()))
    pq.write_table(jan, f"{folder}/yellow_tripdata_2024-01.parquet")
    # February: double passengers, columns reordered and one extra column.
    feb = pa.Table.from_pylist(_month(2, 2), schema=YELLOW_SCHEMA)
    feb = feb.select(list(reversed(feb.column_names))).append_column("extra_note", pa.array(["x", "y"]))
    feb = feb.rename_columns([c.upper() for c in feb.column_names])
    pq.write_table(feb, f"{folder}/yellow_tripdata_2024-02.parquet")
    # March: junk bytes made up for the test.
    with open(f"{folder}/yellow_tripdata_2024-03.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    open(f"{folder}/yellow_tripdata_2024-04.parquet", "wb").close()
    raw, status = read_monthly_folder(spark, folder, ReportWindow(2024, 2024))
    got = raw.collect()
    assert raw.columns == list(RAW_COLUMNS)
    assert len(got) == 5
    assert sorted(r.passenger_count for r in got) == [1.0, 1.0, 2.0, 2.0, 3.0]
    assert {r.source_month for r in got} == {1, 2}
    st = {(r.taxi_color, r.file_month): (r.status, r.rows) for r in status.collect()}
    assert st["yellow", 1] == ("loaded", 3)
    assert st["yellow", 2] == ("loaded", 2)
    assert st["yellow", 3] == st["yellow", 4] == ("unreadable", 0)
    assert st["yellow", 5] == st["green", 1] == ("missing", 0)
    assert len(st) == 24


def test_later_loads_open_only_new_and_changed_files(spark, scratch_dir, monkeypatch):
    folder, table, catalogue = (os.path.join(scratch_dir, name) for name in ("received", "raw", "catalogue"))
    os.makedirs(folder)
    opened = []
    footer_schema = monthly.footer_schema
    monkeypatch.setattr(monthly, "footer_schema", lambda spark, path: opened.append(os.path.basename(path)) or footer_schema(spark, path))
    name = lambda month: f"yellow_tripdata_2024-{month:02d}.parquet"

    def put(month: int, rows: int) -> None:
        pq.write_table(pa.Table.from_pylist(_month(month, rows), schema=YELLOW_SCHEMA), f"{folder}/{name(month)}")

    def load(**options) -> tuple[list[str], dict[int, int]]:
        opened.clear()
        loaded = [os.path.basename(path) for path in monthly.load_new_files(spark, folder, table, catalogue, **options)]
        counts = read_table(spark, table, RAW_SCHEMA).groupBy("source_month").count().collect()
        return loaded, {r.source_month: r["count"] for r in counts}

    put(1, 3)
    put(2, 2)
    assert load() == ([name(1), name(2)], {1: 3, 2: 2})
    assert load() == ([], {1: 3, 2: 2}) and not opened
    put(2, 5)
    put(3, 1)
    assert load(years=[2023]) == ([], {1: 3, 2: 2}) and not opened
    assert load(years=[2024]) == ([name(2), name(3)], {1: 3, 2: 5, 3: 1}) and sorted(opened) == [name(2), name(3)]
    # A file sent again without rows empties its month; junk bytes made up for the test leave it as it was.
    put(1, 0)
    with open(f"{folder}/{name(3)}", "wb") as file:
        file.write(b"not a parquet file")
    assert load() == ([name(1)], {2: 5, 3: 1})
    assert load() == ([], {2: 5, 3: 1}) and not opened
