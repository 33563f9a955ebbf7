"""The popularity stream across micro-batches, restarts and retries, and the
keyed stores behind it."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T

from shelfwise.sinks.tables import VersionedTable
from shelfwise.sources.replay import record_topic, replay_topic
from shelfwise.streaming.popularity import PopularityStream

# Interval counts of items 0..5 of a six-interval run; the fifth interval
# is two thirds of the others.
FULL = [42, 30, 15, 24, 9, 3]
SMALL = [28, 20, 10, 16, 6, 2]


def _message(counts):
    lines = []
    for item, n in enumerate(counts):
        lines += [f"{item},1.5,3,02134,{k},Made Up Name,00501,category=x;brand=y;size=1"
                  for k in range(n)]
    return "\r\n".join(lines)


def _write(folder, index, value):
    path = os.path.join(folder, f"msg-{index:03d}.txt")
    with open(path, "w", newline="") as fh:
        fh.write(value)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def _popular(job, spark):
    out = {}
    for r in job.popular_items(spark).collect():
        out.setdefault(r.batch_id, []).append(int(r.item))
    return {b: sorted(v) for b, v in out.items()}


def test_retried_micro_batch_writes_the_same_rows(spark, scratch):
    target = os.path.join(scratch, "out")
    job = PopularityStream(target, lag=0)
    messages = spark.createDataFrame([(1, _message(FULL)), (2, _message(SMALL))],
                                     "message_id long, value string")
    job.process(messages, 0)
    first = sorted(map(tuple, job.popular_items(spark).collect()))
    job.process(messages, 0)
    assert sorted(map(tuple, job.popular_items(spark).collect())) == first
    assert {r.batch_id for r in job.popular_items(spark).collect()} == {0, 1}


def test_latest_value_store_keeps_untouched_keys(spark, scratch):
    schema = T.StructType([T.StructField("item", T.StringType()),
                           T.StructField("purchases", T.LongType())])
    store = VersionedTable(os.path.join(scratch, "latest"), schema, ["item"])
    store.write(spark.createDataFrame([("a", 5), ("b", 2)], schema), 0)
    store.write(spark.createDataFrame([("a", 1)], schema), 1)
    store.write(spark.createDataFrame([("a", 1)], schema), 1)
    got = {r.item: r.purchases for r in store.current(spark).collect()}
    assert got == {"a": 1, "b": 2}


def test_snapshots_give_the_same_view(spark, scratch):
    schema = T.StructType([T.StructField("item", T.StringType()),
                           T.StructField("purchases", T.LongType()),
                           T.StructField("marker", T.BooleanType())])
    plain = VersionedTable(os.path.join(scratch, "plain"), schema, ["item"], marker="marker",
                           snapshot_every=None)
    snapped = VersionedTable(os.path.join(scratch, "snapped"), schema, ["item"], marker="marker",
                             snapshot_every=2)
    batches = [[("a", 1, False), ("b", 1, False)], [("a", 2, False)],
               [("b", None, True)], [("c", 3, False)], [("a", 5, False), ("b", 7, False)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        plain.write(df, i)
        snapped.write(df, i)
        assert sorted(map(tuple, snapped.current(spark).collect())) == \
            sorted(map(tuple, plain.current(spark).collect()))
    assert os.path.isdir(os.path.join(scratch, "snapped_snapshots", "upto=4"))
    got = {r.item: r.purchases for r in snapped.current(spark).collect()}
    assert got == {"a": 5, "b": 7, "c": 3}
    earlier = {r.item: r.purchases for r in snapped.current(spark, before=3).collect()}
    assert earlier == {"a": 2}


def test_intervals_follow_the_given_arrival_order(spark, scratch):
    job = PopularityStream(os.path.join(scratch, "out"), lag=0,
                           order=("sent_at", "topic_partition", "msg_offset"))
    # Two partitions; message ids group by partition, arrival interleaves them.
    rows = [(1 << 40, 1, 0, 30, "a,1\r\na,1\r\nb,1"), (0, 0, 0, 10, "c,1"),
            (1, 0, 1, 40, "d,1"), ((1 << 40) + 1, 1, 1, 20, "e,1")]
    messages = spark.createDataFrame(rows, "message_id long, topic_partition int, msg_offset long, "
                                           "sent_seconds long, value string")
    messages = messages.withColumn("sent_at", messages.sent_seconds.cast("timestamp"))
    job.process(messages, 0)
    order = {r.item: r.batch_id for r in job.batch_counts(spark).collect()}
    assert order == {"c": 0, "e": 1, "a": 2, "b": 2, "d": 3}


def test_topic_replayed_over_triggers_restart_and_retry(spark, scratch):
    """Two messages per trigger; the fourth trigger has one, the third no lines."""
    values = [FULL, FULL, SMALL, SMALL, None, None, FULL]
    rows = [(10 * i, "\r\n  " if v is None else _message(v)) for i, v in enumerate(values)]
    topic, target = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    record_topic(spark.createDataFrame(rows[::-1], "message_id long, value string"), topic)
    seen = []

    def run(triggers, fail_at=None):
        job = PopularityStream(target, interval="micro_batch")

        def process(messages, trigger):
            seen.append((trigger, sorted(r.message_id for r in messages.collect())))
            job.process(messages, trigger)
            if trigger == fail_at:
                raise RuntimeError("stopped after writing, before the trigger was committed")

        replay_topic(spark, topic, process, os.path.join(scratch, "chk"), 2, triggers)
        return job

    run(1)
    with pytest.raises(StreamingQueryException):
        run(None, fail_at=1)
    job = run(None)
    assert seen == [(0, [0, 10]), (1, [20, 30]), (1, [20, 30]), (2, [40, 50]), (3, [60])]
    # Twice FULL has the threshold 60, twice SMALL 40; the empty trigger keeps it.
    assert _popular(job, spark) == {3: [0]}
    assert {r.batch_id: r.threshold for r in job.batch_thresholds(spark).collect()} == {0: 60.0, 1: 40.0, 3: 30.0}
    assert {r.item: r.purchases for r in job.latest_counts(spark).collect()}["0"] == 42


def test_one_delivery_holds_many_intervals(spark, scratch):
    """Intervals of two messages: two in the first delivery, the rest in the second."""
    values = [FULL, FULL, SMALL, SMALL, None, None, FULL]
    rows = [(10 * i, "\r\n  " if v is None else _message(v)) for i, v in enumerate(values)]
    topic = spark.createDataFrame(rows, "message_id long, value string")
    job = PopularityStream(os.path.join(scratch, "out"), messages=2)
    job.process(topic.where("message_id < 40"), 0)
    job.process(topic.where("message_id >= 40"), 1)
    assert _popular(job, spark) == {3: [0]}
    assert {r.batch_id: r.threshold for r in job.batch_thresholds(spark).collect()} == {0: 60.0, 1: 40.0, 3: 30.0}
    with pytest.raises(ValueError, match="within an interval"):
        job.process(topic, 2)
