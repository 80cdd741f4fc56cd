"""Order streams: the result doesn't depend on batches, stops and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.schemas import ORDER_RAW
from vitrine.sources import tables as t
from vitrine.sources import warehouse as wh
from vitrine.streaming import orders as streams

JOBS = {
    "state": (streams.start_order_state, streams.order_state),
    "months": (streams.start_monthly_orders, streams.monthly_orders),
    "stalled": (streams.start_stalled_orders, streams.stalled_order_alerts),
}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def arrivals(orders, path, files):
    """The orders as ``files`` parts, one after the other."""
    ends = [F.lit(r[1]).cast("timestamp_ntz") for r in orders.select(F.ntile(files).over(Window.orderBy("ingested_at")).alias("n"), "ingested_at").groupBy("n").agg(F.max("ingested_at")).orderBy("n").collect()]
    for low, high in zip([None, *ends], ends, strict=False):
        part = orders.filter(F.col("ingested_at") <= high)
        streams.replay_orders(part if low is None else part.filter(F.col("ingested_at") > low), path)


@pytest.mark.parametrize("job", JOBS)
def test_batches_and_stops_change_nothing(spark, small_dir, scratch, monkeypatch, job):
    start, result = JOBS[job]
    orders = t.orders(spark, small_dir)
    streams.replay_orders(orders, f"{scratch}/whole")
    start(streams.read_order_stream(spark, f"{scratch}/whole"), f"{scratch}/once").awaitTermination()
    want = rows(result(spark, f"{scratch}/once"))
    assert want

    arrivals(orders, f"{scratch}/parts", 5)
    log, stopped = streams._log, []

    def stop_after_writing(batch, path, batch_id):
        log(batch, path, batch_id)
        if batch_id == 2 and not stopped:
            stopped.append(path)
            raise RuntimeError("stopped in the middle of a batch")

    monkeypatch.setattr(streams, "_log", stop_after_writing)
    with pytest.raises(StreamingQueryException):
        start(streams.read_order_stream(spark, f"{scratch}/parts", 1), f"{scratch}/stopped").awaitTermination()
    if job != "stalled":
        result(spark, f"{scratch}/stopped")  # the table now also holds the batch that is sent again
    start(streams.read_order_stream(spark, f"{scratch}/parts", 1), f"{scratch}/stopped").awaitTermination()
    assert stopped and rows(result(spark, f"{scratch}/stopped")) == want


def test_a_stop_while_writing_leaves_the_previous_state(spark, small_dir, scratch, monkeypatch):
    orders, late = t.orders(spark, small_dir), F.col("ingested_at") >= F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")
    for part in (orders.filter(~late), orders.filter(late)):
        streams.replay_orders(part, f"{scratch}/arrivals")
        streams.start_order_state(streams.read_order_stream(spark, f"{scratch}/arrivals"), f"{scratch}/state").awaitTermination()
        if wh.current_version(spark, f"{scratch}/state/current") is None:
            before = rows(streams.order_state(spark, f"{scratch}/state"))

    def stop(*args):
        raise RuntimeError("stopped before the new version was complete")

    monkeypatch.setattr(wh, "commit", stop)
    with pytest.raises(RuntimeError):
        streams.order_state(spark, f"{scratch}/state")
    assert rows(wh.read_table(spark, f"{scratch}/state/current", "rows")) == before
    monkeypatch.undo()
    assert sum(r[-1] for r in rows(streams.order_state(spark, f"{scratch}/state"))) == orders.count()


def test_stalled_orders(spark):
    # Made-up versions: 1 is updated in time, 2 a microsecond late, 3 is closed, 4 waits, 5 comes last.
    day, week = dt.datetime(2024, 1, 1), dt.timedelta(days=7)
    tick = dt.timedelta(microseconds=1)
    made = [(1, day, "sent"), (1, day + week, "delivered"), (2, day, None), (2, day + week + tick, "delivered"), (3, day, "canceled"), (4, day + 2 * tick, "sent"), (5, day + week + 2 * tick, "sent")]
    versions = spark.createDataFrame([*made, made[2]], "order_id long, ingested_at timestamp_ntz, shipping_status string")
    got = {(r.order_id, r.ingested_at): r.state for r in streams.stalled_orders(versions).collect()}
    assert {k for k, v in got.items() if v == "alert"} == {(2, day)}
    assert {k[0] for k, v in got.items() if v == "waiting"} == {4, 5}


def test_streams_without_orders(spark, scratch):
    streams.replay_orders(spark.createDataFrame([], ORDER_RAW), f"{scratch}/none")
    for job, (start, result) in JOBS.items():
        start(streams.read_order_stream(spark, f"{scratch}/none"), f"{scratch}/{job}").awaitTermination()
        assert result(spark, f"{scratch}/{job}").count() == 0


def test_a_first_batch_is_published_without_merging_it_again(spark, tmp_path):
    def merge(rows):
        merged.append(rows)
        return rows.distinct()

    merged, schema = [], streams.SIGHTING
    for batch, order in enumerate((1, 2, 2)):
        streams._log(spark.createDataFrame([(None, order)], schema), f"{tmp_path}/log", batch)
        rows = streams._publish_merged(spark, str(tmp_path), schema, merge)
        assert len(merged) == batch
    assert sorted(r.order_id for r in rows.collect()) == [1, 2]
