"""Streaming jobs stopped and restarted midway end where the batch jobs end.

Each table is cut into files in its stored order and dropped into a landing
folder in two rounds; the stream runs over the first round, stops, and runs
again from the same checkpoint after the second round arrives (which also
re-sends some rows or files already processed).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, rows_of, tables_root
from orderflow.operators import changes as ch
from orderflow.operators import events as ev
from orderflow.operators import report
from orderflow.schema import CHANGE_SCHEMA, EVENT_SCHEMA, FEED_SCHEMA
from orderflow.sources.feed import parse_feed, quarantine_feed
from orderflow.sources.tables import read_table, stream_files
from orderflow.streaming import batches, changes_stream, event_streams, feed_stream, stuck_orders

ARROW = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(),
         "decimal(18,2)": pa.decimal128(18, 2), "timestamp_ntz": pa.timestamp("us")}


def _arrow_schema(schema):
    return pa.schema([(f.name, ARROW[f.dataType.simpleString()]) for f in schema.fields])


def _drop(pdf, folder, name, schema):
    pq.write_table(pa.Table.from_pandas(pdf, schema=_arrow_schema(schema), preserve_index=False),
                   os.path.join(folder, f"{name}.parquet"))
    time.sleep(0.05)  # keep modification times in arrival order


def _chunks(pdf, n):
    size = max(1, -(-len(pdf) // n))
    return [pdf.iloc[i:i + size] for i in range(0, len(pdf), size)]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _events(spark):
    return read_table(spark, os.path.join(tables_root(), "odd"), "milestone_events")


def test_event_streams_survive_restart(spark):
    events = _events(spark)
    pdf = events.toPandas()
    parts = _chunks(pdf, 6)
    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    for i, part in enumerate(parts[:3]):
        _drop(part, land, f"p{i}", EVENT_SCHEMA)
    def stream():
        return stream_files(spark, land, EVENT_SCHEMA, files_per_batch=1)
    jobs = {
        "dedup": lambda: event_streams.dedup_stream(stream(), f"{work}/dedup", f"{work}/c1"),
        "timelines": lambda: event_streams.timeline_stream(stream(), f"{work}/tl", f"{work}/c2"),
        "hourly": lambda: event_streams.hourly_stream(stream(), f"{work}/hr", f"{work}/c3"),
    }
    for start in jobs.values():
        _run(start())
    for i, part in enumerate(parts[3:], start=3):
        _drop(part, land, f"p{i}", EVENT_SCHEMA)
    _drop(parts[0].head(50), land, "p9_redelivered", EVENT_SCHEMA)  # copies sent again later
    for start in jobs.values():
        _run(start())

    deduped = spark.read.schema(EVENT_SCHEMA).parquet(f"{work}/dedup")
    assert deduped.count() == events.select("event_id").distinct().count()
    assert rows_of(deduped) == rows_of(ev.dedup_events(events))
    assert rows_of(event_streams.current_timelines(spark, f"{work}/tl")) == rows_of(ev.order_timelines(events))
    assert rows_of(event_streams.current_hourly_counts(spark, f"{work}/hr")) == \
        rows_of(ev.hourly_milestone_counts(events))


def _landed_feed(spark, files):
    land = tempfile.mkdtemp(prefix="land-")
    for i, f in enumerate(files):
        _drop(f, land, f"f{i:03d}", FEED_SCHEMA)
    return spark.read.schema(FEED_SCHEMA).parquet(land)


def test_feed_files_are_taken_whole_and_once(spark, monkeypatch):
    feed = read_table(spark, os.path.join(tables_root(), "sf0.01"), "order_feed")
    pdf = feed.toPandas().sort_values(["received_at", "feed_file", "line_no"])
    files = [g for _, g in pdf.groupby("feed_file", sort=False)]
    work, half = tempfile.mkdtemp(prefix="work-"), len(files) // 2
    # Each file lies in two parts, the later one first.
    early = _landed_feed(spark, [part for f in files[:half] for part in (f.iloc[9:], f.iloc[:9])])
    feed_stream.ingest_files(early, work, files_per_batch=1, batches=1)
    names = [f.feed_file.iloc[0] for f in files]
    assert {r.feed_file for r in feed_stream.ingested_rows(spark, work).select("feed_file").distinct().collect()} == set(names[:1])
    with monkeypatch.context() as patch:  # stop after the next files are written down
        patch.setattr(feed_stream, "parse_lines", None)
        with pytest.raises(TypeError):
            feed_stream.ingest_files(early, work, files_per_batch=1)
    feed_stream.update_figures(spark, work)
    resent = files[0].assign(line_no=files[0].line_no + 1000)  # a finished file comes again with new lines
    everything = _landed_feed(spark, [*files, resent])
    feed_stream.ingest_files(everything, work, files_per_batch=2)
    assert rows_of(feed_stream.ingested_rows(spark, work)) == rows_of(parse_feed(feed))
    assert rows_of(feed_stream.quarantined_lines(spark, work)) == rows_of(quarantine_feed(feed))

    feed_stream.update_figures(spark, work)
    figures = {r.feed_file: tuple(r)[3:] for r in feed_stream.running_figures(spark, work).collect()}
    assert list(figures) and set(figures) == set(names)
    for upto in (1, 2, half, len(files)):
        so_far = parse_feed(feed.where(F.col("feed_file").isin(names[:upto])))
        assert figures[names[upto - 1]] == tuple(report.kpi_summary(so_far).first())


def test_change_stream_survives_restart(spark):
    tables_dir = os.path.join(tables_root(), "sf0.001")
    orders = read_table(spark, tables_dir, "erp_orders")
    changes = read_table(spark, tables_dir, "order_changes")
    parts = _chunks(changes.toPandas(), 5)
    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    # The later half goes first, so older changes arrive late after the restart.
    order = [3, 4, 0, 1, 2]
    def stream():
        return stream_files(spark, land, CHANGE_SCHEMA, files_per_batch=1)
    for n, i in enumerate(order[:2]):
        _drop(parts[i], land, f"c{n}", CHANGE_SCHEMA)
    _run(changes_stream.merge_stream(stream(), f"{work}/tables", f"{work}/ckpt"))
    for n, i in enumerate(order[2:], start=2):
        _drop(parts[i], land, f"c{n}", CHANGE_SCHEMA)
    _drop(parts[3].head(20), land, "c9_redelivered", CHANGE_SCHEMA)
    _run(changes_stream.merge_stream(stream(), f"{work}/tables", f"{work}/ckpt"))
    got = changes_stream.current_orders(spark, orders, f"{work}/tables")
    assert rows_of(got) == rows_of(ch.merge_changes(orders, changes))


def test_compacted_change_stream_matches_batch_merge(spark):
    tables_dir = os.path.join(tables_root(), "sf0.001")
    orders = read_table(spark, tables_dir, "erp_orders")
    changes = read_table(spark, tables_dir, "order_changes")
    parts = _chunks(changes.toPandas(), 4)
    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    root = f"{work}/tables"
    def stream():
        return stream_files(spark, land, CHANGE_SCHEMA, files_per_batch=1)
    assert changes_stream.compact_histories(spark, root) is None
    for n in (0, 1):
        _drop(parts[n], land, f"c{n}", CHANGE_SCHEMA)
    _run(changes_stream.merge_stream(stream(), root, f"{work}/ckpt"))
    first = changes_stream.compact_histories(spark, root)
    assert first is not None
    assert changes_stream.compact_histories(spark, root) == first
    seen = spark.read.schema(CHANGE_SCHEMA).parquet(land)
    assert rows_of(changes_stream.current_orders(spark, orders, root)) == rows_of(ch.merge_changes(orders, seen))
    # Later batches land on top of the snapshot, before and after the next compaction.
    for n in (2, 3):
        _drop(parts[n], land, f"c{n}", CHANGE_SCHEMA)
    _drop(parts[0].head(10), land, "c9_redelivered", CHANGE_SCHEMA)
    _run(changes_stream.merge_stream(stream(), root, f"{work}/ckpt"))
    expected = rows_of(ch.merge_changes(orders, changes))
    assert rows_of(changes_stream.current_orders(spark, orders, root)) == expected
    second = changes_stream.compact_histories(spark, root)
    assert second != first
    assert rows_of(changes_stream.current_orders(spark, orders, root)) == expected


def test_compacted_event_tables_match_batch_results(spark):
    events = _events(spark)
    parts = _chunks(events.toPandas(), 4)
    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    def stream():
        return stream_files(spark, land, EVENT_SCHEMA, files_per_batch=1)
    def run_both():
        _run(event_streams.timeline_stream(stream(), f"{work}/tl", f"{work}/c2"))
        _run(event_streams.hourly_stream(stream(), f"{work}/hr", f"{work}/c3"))
    assert event_streams.compact_timelines(spark, f"{work}/tl") is None
    for i in (0, 1):
        _drop(parts[i], land, f"p{i}", EVENT_SCHEMA)
    run_both()
    seen = spark.read.schema(EVENT_SCHEMA).parquet(land)
    first = event_streams.compact_timelines(spark, f"{work}/tl")
    assert event_streams.compact_timelines(spark, f"{work}/tl") == first
    event_streams.compact_hourly_counts(spark, f"{work}/hr")
    assert rows_of(event_streams.current_timelines(spark, f"{work}/tl")) == rows_of(ev.order_timelines(seen))
    assert rows_of(event_streams.current_hourly_counts(spark, f"{work}/hr")) == \
        rows_of(ev.hourly_milestone_counts(seen))
    # Later events update orders and windows already in the snapshots.
    for i in (2, 3):
        _drop(parts[i], land, f"p{i}", EVENT_SCHEMA)
    _drop(parts[1].head(30), land, "p9_redelivered", EVENT_SCHEMA)  # copies sent again later
    run_both()
    for compact in (False, True):
        if compact:
            assert event_streams.compact_timelines(spark, f"{work}/tl") != first
            event_streams.compact_hourly_counts(spark, f"{work}/hr")
        assert rows_of(event_streams.current_timelines(spark, f"{work}/tl")) == \
            rows_of(ev.order_timelines(events))
        assert rows_of(event_streams.current_hourly_counts(spark, f"{work}/hr")) == \
            rows_of(ev.hourly_milestone_counts(events))


def test_tables_in_part_files_give_the_rows_of_one_file(spark):
    whole = os.path.join(tables_root(), "sf0.001")
    parts = tempfile.mkdtemp(prefix="parts-")
    for name in ("milestone_events", "order_feed", "order_changes", "erp_orders"):
        read_table(spark, whole, name).repartition(3).write.parquet(f"{parts}/{name}.parquet")
    for job in (event_streams.milestone_events_dedup, event_streams.event_order_timelines,
                event_streams.hourly_milestone_counts, event_streams.watermarked_daily_cycle_time,
                feed_stream.order_feed_incremental_ingest, changes_stream.order_changes_stream_merge):
        want = rows_of(job(spark, whole))
        assert want and rows_of(job(spark, parts)) == want, job.__name__


def test_half_written_batch_is_replayed_once(spark):
    table = tempfile.mkdtemp(prefix="table-")
    rows = spark.range(10).selectExpr("id as change_id")
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table}/batch_id=0/attempt=died")
    schema = rows.schema
    assert batches.read_batches(spark, table, schema).count() == 0
    for _ in range(2):
        batches.append_batch(rows, table, 0)
    assert batches.read_batches(spark, table, schema).count() == 10


def test_each_final_day_is_emitted_once(spark):
    # Made-up events: order, milestone, day of 2025 on which it happened; each list arrives as one file.
    files = [
        [("A", "created", 1), ("B", "created", 2), ("A", "invoiced", 5)],
        [("C", "created", 140), ("B", "invoiced", 150), ("B", "invoiced", 150), ("D", "created", 151)],
        [("D", "invoiced", 5), ("C", "invoiced", 150), ("D", "approved", 160)],  # D's invoice is far too late
        [("C", "approved", 170), ("D", "invoiced", 170)],
    ]
    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    start = dt.datetime(2025, 1, 1, 12)
    seen = []
    for i, events in enumerate(files):
        rows = [(100 * i + n, order, step, start + dt.timedelta(days=day - 1), start + dt.timedelta(days=200 + i), "WEB")
                for n, (order, step, day) in enumerate(events)]
        _drop(pd.DataFrame(rows, columns=EVENT_SCHEMA.names), land, f"e{i}", EVENT_SCHEMA)
        _run(event_streams.daily_cycle_stream(stream_files(spark, land, EVENT_SCHEMA, 1), work, f"{work}/ckpt"))
        days = batches.read_batches(spark, f"{work}/days", event_streams.DAILY_SCHEMA)
        seen.append(sorted(tuple(r)[:3] for r in days.collect()))
    fifth, late = (dt.date(2025, 1, 5), 1, 4.0), (dt.date(2025, 5, 30), 2, 79.0)  # 148 and 10 days
    assert seen == [[], [fifth], [fifth, late], [fifth, late]]


@pytest.mark.parametrize("cuts", [1, 7])
def test_stuck_orders_are_reported_once_across_restarts(spark, cuts):
    tables_dir = os.path.join(tables_root(), "odd")
    pdf = read_table(spark, tables_dir, "milestone_events").toPandas().sort_values("ingest_time", kind="stable")
    land, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    reported = 0
    for i, part in enumerate(_chunks(pdf, cuts)):
        _drop(part, land, f"p{i}", EVENT_SCHEMA)
        if i in (2, cuts - 1):  # stop and restart midway
            stream = stream_files(spark, land, EVENT_SCHEMA, files_per_batch=1)
            _run(stuck_orders.stuck_order_stream(stream, f"{work}/alerts", f"{work}/checkpoint"))
            alerts = spark.read.schema(stuck_orders.ALERT_SCHEMA).parquet(f"{work}/alerts")
            assert alerts.count() > reported
            reported = alerts.count()
    assert_same_rows(alerts, stuck_orders.STUCK_ORDER_ALERTS_SQL, tables_dir, ("milestone_events",))


def test_stuck_orders_in_the_whole_table(spark, tmp_path):
    tables_dir = os.path.join(tables_root(), "sf0.01")
    alerts = stuck_orders.stuck_order_alerts(spark, tables_dir, str(tmp_path))
    assert_same_rows(alerts, stuck_orders.STUCK_ORDER_ALERTS_SQL, tables_dir, ("milestone_events",))


def test_stuck_orders_are_reported_once_when_a_batch_stops_halfway(spark, tmp_path, monkeypatch):
    day = dt.datetime(2025, 3, 1)
    news = [("A", 0), ("B", 0), ("B", 9), ("B", 19), ("C", 0), ("C", 12), ("D", 5)]  # made up
    rows = [{"event_id": i, "order_id": key, "milestone": "created", "event_time": day, "ingest_time": day + dt.timedelta(days=n),
             "source_system": "ERP"} for i, (key, n) in enumerate(news)]
    spark.createDataFrame([tuple(r.get(c) for c in EVENT_SCHEMA.names) for r in rows], EVENT_SCHEMA).coalesce(1) \
        .write.parquet(f"{tmp_path}/land")

    def start():
        stream = stream_files(spark, f"{tmp_path}/land", EVENT_SCHEMA)
        return stuck_orders.stuck_order_stream(stream, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")

    def stop_at_clock(df, table, batch_id):
        if table.endswith("_clock"):
            raise RuntimeError("stopped")
        batches.append_batch(df, table, batch_id)

    with monkeypatch.context() as patch:
        patch.setattr(stuck_orders, "append_batch", stop_at_clock)
        with pytest.raises(Exception, match="stopped"):
            start().awaitTermination()
    _run(start())
    alerts = spark.read.schema(stuck_orders.ALERT_SCHEMA).parquet(f"{tmp_path}/alerts")
    assert sorted((r.order_id, (r.waiting_since - day).days) for r in alerts.collect()) == [("A", 0), ("C", 0), ("D", 5)]


def test_stuck_orders_need_no_python_for_each_order(spark, tmp_path):
    timers = spark.createDataFrame([], stuck_orders.TIMER_SCHEMA)
    news = spark.createDataFrame([("A", 5, 0)], "order_id string, at long, stage int")
    plan = stuck_orders._judged_timers(news, timers, 9, 3)._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Arrow" not in plan and "Python" not in plan
