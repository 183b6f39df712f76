"""Repeats within a week over several batches and restarts, on messages made up for the test."""

import datetime as dt
import json

from plaintive.plans.streams import STREAM_DEDUP_RECENT_LINKS_SQL, stream_dedup_recent_links
from plaintive.schemas import MESSAGE_SCHEMA
from plaintive.sources.topic import read_topic_folder
from plaintive.streaming.recent_links import drop_recent_repeats

from .helpers import duckdb_over, multiset, rows_of, sql_rows

DAY = dt.timedelta(days=1)


def _send(spark, folder, messages):
    rows = [(0, offset, dt.datetime(2025, 1, 1) + day * DAY, bytearray(json.dumps({"link": link}).encode())) for offset, day, link in messages]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_repeat_is_dropped_for_a_week_across_restarts(spark, tmp_path):
    topic, out, progress = (str(tmp_path / name) for name in ("topic", "out", "progress"))
    # A dropped repeat doesn't prolong the week; exactly seven days still count as a repeat.
    batches = [[(0, 0, "a"), (1, 1, "b"), (2, 6, "a"), (3, 0, None)], [(4, 7, "a"), (5, 7.5, "a"), (6, 9, "b")], [(7, 40, "c"), (8, 41, "a")], [(9, 60, "b")]]
    for batch in batches:
        _send(spark, topic, batch)
        query = drop_recent_repeats(read_topic_folder(spark, topic), out, progress)
        query.awaitTermination()
        assert query.exception() is None
    assert sorted(r[0] for r in spark.read.parquet(out).select("msg_offset").collect()) == [0, 1, 5, 6, 7, 8, 9]
    state = spark.read.format("statestore").load(progress)
    links = [link for r in state.collect() for link in r["value"]["groupState"]["links"]]
    assert set(links) <= {"a", "b", "c"} and len(links) < 3  # what is long past was forgotten


def test_links_share_their_steps(spark, tmp_path):
    topic, out, progress = (str(tmp_path / name) for name in ("topic", "out", "progress"))
    _send(spark, topic, [(n, n / 100, f"link {n % 60}") for n in range(120)])
    drop_recent_repeats(read_topic_folder(spark, topic), out, progress, groups=3).awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(out).select("msg_offset").collect()) == list(range(60))
    assert spark.read.format("statestore").load(progress).count() <= 3


def test_stored_topic_matches_the_reference(spark, data_root):
    found = stream_dedup_recent_links(spark, f"{data_root}/sf0.001")
    names, want = sql_rows(duckdb_over(f"{data_root}/sf0.001"), STREAM_DEDUP_RECENT_LINKS_SQL)
    assert found.columns == names and multiset(rows_of(found)) == multiset(want)
