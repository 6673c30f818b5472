"""Monthly files as received: damage of every kind, drifting types, and values that don't fit."""

from __future__ import annotations

import io
import logging
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tables import YELLOW_SCHEMA, yellow_row
from tripcarbon.operators.quality import profile_received
from tripcarbon.plans import jobs
from tripcarbon.schema import ReportWindow
from tripcarbon.sources import received

NAME = "yellow_tripdata_2024-{:02d}.parquet"


def _file(month: int = 1, rows: int = 4, **columns: pa.Array) -> bytes:
    times = (f"2024-{month:02d}-01 10:00:00", f"2024-{month:02d}-01 10:20:00")
    trips = [yellow_row(*times, passengers=1.0, miles=2.0 + i, source=NAME.format(month)) for i in range(rows)]
    table = pa.Table.from_pylist(trips, schema=YELLOW_SCHEMA).drop_columns(["source_file"])
    for name, values in columns.items():
        table = table.set_column(table.schema.get_field_index(name), name.upper(), values)
    out = io.BytesIO()
    pq.write_table(table, out)
    return out.getvalue()


def _damaged_page(content: bytes) -> bytes:
    """The file with its last column's pages overwritten, made up for the test."""
    last = pq.ParquetFile(io.BytesIO(content)).metadata.row_group(0)
    column = last.column(last.num_columns - 1)
    start = column.dictionary_page_offset or column.data_page_offset
    return content[:start] + b"\xff" * column.total_compressed_size + content[start + column.total_compressed_size :]


GOOD = _file()
TEXT = pa.array([" 2 ", "two", "1e1", None])
RECEIVED = [
    (1, NAME.format(1), GOOD),
    (2, NAME.format(2), b""),
    (3, NAME.format(3), GOOD[:-7]),
    (4, NAME.format(4), b"PAR1PAR1"),
    (5, NAME.format(5), _damaged_page(GOOD)),
    (6, NAME.format(1), _file(1, passenger_count=TEXT, trip_distance=pa.array(["3.5", "", ".5", "x1"]))),
    (7, "green_tripdata_2013-01.parquet", b"junk"),
    (8, "notes.parquet", _file(3, passenger_count=pa.array([1.5, 3e10, float("nan"), 2147483647.4]))),
]


def test_causes(spark):
    df = spark.createDataFrame(RECEIVED, "receipt_id bigint, file_name string, content binary")
    got = {r.receipt_id: (r.byte_size, r.cause) for r in received.damaged_files(df).collect()}
    sizes = {i: len(c) for i, _, c in RECEIVED}
    causes = {2: "empty", 3: "cut_off", 4: "footer", 5: "data", 7: "cut_off"}
    assert got == {i: (sizes[i], cause) for i, cause in causes.items()}


def test_load_goes_on_past_damaged_files(spark, scratch_dir, caplog):
    df = spark.createDataFrame(RECEIVED, "receipt_id bigint, file_name string, content binary")
    window = ReportWindow(2023, 2024)
    with caplog.at_level(logging.WARNING):
        for _ in range(2):
            raw, status = received.load_received(spark, df, f"{scratch_dir}/raw", f"{scratch_dir}/status", window)
    assert sum("damaged" in m for m in caplog.messages) == 2 * 4
    assert sorted(r.trip_distance or 0 for r in raw.collect()) == [0, 0, 0.5, 2.0, 3.0, 3.5, 4.0, 5.0]
    assert raw.where("passenger_count = 10 AND pickup_ts IS NOT NULL").count() == 1
    got = {(r.vehicle_type, r.source_year): tuple(r)[2:] for r in profile_received(spark, raw, status, window).collect()}
    assert len(got) == 6
    assert got["yellow_taxi", 2024] == got["yellow_taxi", None] == (2, 4, 8, 3.0)
    assert got["green_taxi", 2023] == (0, 0, 0, 0.0)


def test_unfit_values(spark):
    df = spark.createDataFrame(RECEIVED, "receipt_id bigint, file_name string, content binary")
    got = {(r.receipt_id, r.column_name): (r.unfit_values, r.known_values) for r in received.unfit_values(df).collect()}
    assert got == {(6, "passenger_count"): (1, 3), (6, "trip_distance"): (2, 4), (8, "passenger_count"): (2, 4)}


def test_given_files(spark, odd_dir):
    """Every received file is either loaded or listed with its damage."""
    files = spark.read.parquet(f"{odd_dir}/received_files.parquet")
    causes = jobs.status_by_cause(spark, odd_dir)
    profile = jobs.load_received_files(spark, odd_dir, 1, 9999).where("source_year IS NULL")
    assert profile.selectExpr("sum(files + damaged_files) n").first().n == files.where(files.file_name.rlike(received.FILE_NAME)).count()
    assert {r.cause for r in causes.select("cause").distinct().collect()} == {"empty", "cut_off", "footer", "data"}


def test_folder_with_a_damaged_page(spark, scratch_dir, caplog):
    folder = f"{scratch_dir}/files"
    os.makedirs(folder)
    for month, content in ((1, GOOD), (2, _damaged_page(_file(2))), (3, _file(3))):
        with open(f"{folder}/{NAME.format(month)}", "wb") as out:
            out.write(content)
    rows = jobs.load_monthly_folder(spark, folder, scratch_dir)
    assert sorted({r.source_month for r in rows.collect()}) == [1, 3] and rows.count() == 8
    assert any("2024-02" in m for m in caplog.messages)
    status = jobs.load_monthly_folder_status(spark, folder, 2024, 2024)
    assert {r.file_month: r.rows for r in status.where("status = 'loaded'").collect()} == {1: 4, 3: 4}
    assert [r.file_month for r in status.where("status = 'unreadable'").collect()] == [2]
