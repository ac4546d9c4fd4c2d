"""The streaming flight audit: every row exactly once, across restarts and interrupted batches.

All rows here are made up for the tests, malformed values included on purpose.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tamis.functions.rules import apply_rules
from tamis.plans.aviation_rules import flight_rules
from tamis.streaming.flight_audit import audit_flight_stream, count_flight_flags, exact_glob
from tamis.streaming.flight_corrections import correct_flights
from tamis.sources.tables import FLIGHT_COLUMNS, FLIGHTS_SCHEMA
from tests.test_rules import GOOD_FLIGHT


def _batch(spark, path, rows):
    spark.createDataFrame([tuple(r.get(c) for c in FLIGHT_COLUMNS) for r in rows],
                          FLIGHTS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _multiset(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_restart_neither_loses_nor_repeats(spark, scratch):
    landing, table, checkpoint = (f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp")
    first = [GOOD_FLIGHT, GOOD_FLIGHT, dict(GOOD_FLIGHT, year="1949")]
    late = [dict(GOOD_FLIGHT, year="2020", dep_time="NA"), dict(GOOD_FLIGHT, tailnum=None)]
    _batch(spark, landing, first)
    out = audit_flight_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    assert out.count() == 3
    _batch(spark, landing, late)
    _batch(spark, landing, [GOOD_FLIGHT])
    out = audit_flight_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    # Running again with nothing new changes nothing.
    out = audit_flight_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    expected = apply_rules(spark.read.schema(FLIGHTS_SCHEMA).parquet(landing), flight_rules())
    assert _multiset(out) == _multiset(expected)
    assert out.count() == 6
    assert out.columns == FLIGHT_COLUMNS + [r.flag for r in flight_rules()]


def test_interrupted_batch_is_not_written_twice(spark, scratch):
    landing, table, checkpoint = (f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp")
    _batch(spark, landing, [GOOD_FLIGHT])
    _batch(spark, landing, [dict(GOOD_FLIGHT, month="13")])
    audit_flight_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    # Simulate a stop after the last batch's files were written but before it was committed.
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    out = audit_flight_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    assert out.count() == 2
    assert sorted(r["qa_year_month_day"] or "" for r in out.collect()) == ["", "IM"]


def test_single_file_source(spark, scratch):
    _batch(spark, f"{scratch}/in", [GOOD_FLIGHT])
    part = next(n for n in os.listdir(f"{scratch}/in") if n.endswith(".parquet"))
    os.rename(f"{scratch}/in/{part}", f"{scratch}/flights.parquet")
    out = audit_flight_stream(spark, exact_glob(f"{scratch}/flights.parquet"),
                              f"{scratch}/table", f"{scratch}/cp")
    assert out.count() == 1


def test_a_file_dated_long_before_the_newest_is_read(spark, scratch):
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp"
    _batch(spark, landing, [GOOD_FLIGHT])
    audit_flight_stream(spark, landing, table, checkpoint)
    before = set(os.listdir(landing))
    _batch(spark, landing, [dict(GOOD_FLIGHT, year="2020")])
    for name in set(os.listdir(landing)) - before:
        os.utime(f"{landing}/{name}", (1_000_000_000, 1_000_000_000))
    assert audit_flight_stream(spark, landing, table, checkpoint).count() == 2


def test_running_counts_cover_all_batches_and_restarts(spark, scratch):
    from tamis.functions.rules import flag_columns
    from tamis.operators.flags import flag_histogram

    landing, counts, checkpoint = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/cp"
    for rows in ([GOOD_FLIGHT] * 2, [dict(GOOD_FLIGHT, month="13")], [GOOD_FLIGHT]):
        _batch(spark, landing, rows)
        found = count_flight_flags(spark, landing, counts, checkpoint, max_files_per_trigger=1)
    found = count_flight_flags(spark, landing, counts, checkpoint)
    audited = apply_rules(spark.read.schema(FLIGHTS_SCHEMA).parquet(landing), flight_rules())
    assert _multiset(found) == _multiset(flag_histogram(audited, flag_columns(flight_rules())))


def test_default_output_folder_outlives_a_session(spark):
    from tamis.session import output_path, run_path

    path = output_path(spark, "job", "/data/in")
    of_this_session = spark.sparkContext.getCheckpointDir().rsplit("/", 1)[1]
    assert "/tamis/job/in-" in path and of_this_session not in path
    assert run_path(spark, "job") != run_path(spark, "job")


def test_streams_before_any_file_has_arrived(spark, scratch):
    os.mkdir(f"{scratch}/landing")
    for name, run in (("audit", audit_flight_stream), ("counts", count_flight_flags),
                      ("current", correct_flights)):
        places = f"{scratch}/landing", f"{scratch}/{name}", f"{scratch}/{name}_progress"
        assert run(spark, *places).count() == 0
    _batch(spark, f"{scratch}/landing", [GOOD_FLIGHT])
    assert correct_flights(spark, *places).count() == 1


def test_corrections_replace_flights_however_late_they_arrive(spark, scratch):
    def file(name, rows):
        table = pa.Table.from_pylist([{c: r.get(c) for c in FLIGHT_COLUMNS} for r in rows],
                                     pa.schema([(c, pa.string()) for c in FLIGHT_COLUMNS]))
        pq.write_table(table, f"{scratch}/landing/{name}.parquet")

    def current():
        found = correct_flights(spark, f"{scratch}/landing", f"{scratch}/table",
                                f"{scratch}/checkpoint", max_files_per_trigger=1)
        assert found.columns == FLIGHT_COLUMNS
        return sorted((r.flight or "-", r.month, r.dep_delay or "-") for r in found.collect())

    def flight(number, delay, month="5"):
        return dict(GOOD_FLIGHT, flight=number, dep_delay=delay, month=month)
    os.mkdir(f"{scratch}/landing")
    file("a", [flight("1", "10"), flight("1", "20"), flight("2", "1"), flight("NA", "3")])
    file("b", [flight("2", None), flight("NA", "3"), flight(None, "4"), flight("1", "9", "05")])
    expected = [("-", "5", "4"), ("1", "05", "9"), ("1", "5", "20"), ("2", "5", "-"),
                ("NA", "5", "3"), ("NA", "5", "3")]
    assert current() == expected == current()
    file("c", [flight("1", "NA")])
    expected[2] = ("1", "5", "NA")
    assert current() == expected
    # A stop after the last batch was stored, but before that was recorded.
    last = max(int(n) for n in os.listdir(f"{scratch}/checkpoint/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{scratch}/checkpoint/commits/{name}")
    assert current() == expected
