"""Severity settled from two streams that arrive in different steps; complaints and replies are made up for the test."""

import datetime as dt
import json

import pytest

from plaintive.functions.keywords import load_rule_set
from plaintive.plans.streams import REPLIES_DDL, STREAM_SETTLE_SEVERITY_SQL, stream_settle_severity
from plaintive.schemas import MESSAGE_SCHEMA
from plaintive.sources.topic import read_topic_folder
from plaintive.streaming.settle import settle, settle_severity

from .helpers import duckdb_over, multiset, rows_of, sql_rows


def _day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def test_first_label_in_the_span_counts_once_no_earlier_one_can_come():
    waiting, labels = [(10, 0, 0, "x"), (21, 0, 1, "y"), (60, 0, 2, "z")], [(40, 2, 0, "orta"), (20, 5, 1, "dusuk"), (20, 5, 0, "yuksek"), (9, 1, 0, "orta")]
    settled, left, needed, again = settle(waiting, labels, 20, 30)
    assert settled == [] and left == waiting and needed == [(20, 5, 0, "yuksek"), (20, 5, 1, "dusuk"), (40, 2, 0, "orta")] and again == 20
    settled, left, needed, again = settle(left, needed, 21, 30)
    assert settled == [((10, 0, 0, "x"), (20, 5, 0, "yuksek"))] and needed == [(40, 2, 0, "orta")] and again == 40
    assert settle(left[1:], [], 91, 30) == ([((60, 0, 2, "z"), None)], [], [], None)


# What each step brings: messages (offset, day, link, text) and replies (batch, day, link, label).
MESSAGES = [(0, 0, "a", "plain"), (1, 1, "b", "plain"), (2, 2, None, "plain"), (3, 3, "a", "awful"), (4, 20, "a", "plain"), (5, 21, "c", "plain"), (6, 90, "b", "plain")]
REPLIES = [(1, 0.5, "b", "dusuk"), (2, 5, "a", "yuksek"), (3, 6, "a", "dusuk"), (4, 31, "b", "yuksek"), (5, 51.5, "c", "dusuk"), (6, 95, "z", "orta")]
WANT = {0: ("yuksek", "model", _day(5)), 1: ("yuksek", "model", _day(31)), 2: ("orta", "fallback", None), 3: ("yuksek", "rule", None),
        4: ("orta", "fallback", None), 5: ("orta", "fallback", None), 6: ("orta", "fallback", None)}


@pytest.mark.parametrize("steps", [
    [(MESSAGES, REPLIES)],
    [(MESSAGES, []), ([], REPLIES[:3]), ([], REPLIES[3:])],
    [([], REPLIES), (MESSAGES[:4], []), (MESSAGES[4:], [])],
], ids=["together", "messages first", "replies first"])
def test_steps_and_restarts_dont_change_the_result(spark, tmp_path, steps):
    topic, replies, marks, out, progress = (str(tmp_path / name) for name in ("topic", "replies", "marks", "out", "progress"))
    rules = spark.createDataFrame([(1, "high", 1, "yuksek", "awful"), (2, "low", 1, "dusuk", "trifle")],
                                  "rule_id int, rule_set string, priority int, label string, keyword string")
    high, low = load_rule_set(rules, "high"), load_rule_set(rules, "low")
    for number, (sent, replied) in enumerate([*steps, ([], [])]):
        ended = [(_day(999),)] if number == len(steps) else []
        spark.createDataFrame([(0, n, _day(day), bytearray(json.dumps({"link": link, "metin": text}).encode())) for n, day, link, text in sent],
                              MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        spark.createDataFrame([(n, [link], ["plain"], json.dumps({"0": label}), _day(day)) for n, day, link, label in replied],
                              REPLIES_DDL).coalesce(1).write.mode("append").parquet(replies)
        spark.createDataFrame(ended, "at timestamp").coalesce(1).write.mode("append").parquet(marks)
        query = settle_severity(read_topic_folder(spark, topic), read_topic_folder(spark, replies, schema=REPLIES_DDL),
                                read_topic_folder(spark, marks, schema="at timestamp"), high, low, out, progress)
        query.awaitTermination()
        assert query.exception() is None
        if len(steps) == 1 and not ended:  # both streams are past all of these, so they don't wait for the mark
            assert {0, 1, 2, 3, 4, 5} == {r[0] for r in spark.read.parquet(out).select("msg_offset").collect()}
    found = spark.read.parquet(out).select("msg_offset", "severity", "severity_source", "replied_at").collect()
    assert len(found) == len(WANT) and {r[0]: tuple(r[1:]) for r in found} == WANT


def test_links_share_their_steps(spark, tmp_path):
    topic, replies, marks, out, progress = (str(tmp_path / name) for name in ("topic", "replies", "marks", "out", "progress"))
    none = load_rule_set(spark.createDataFrame([], "rule_id int, rule_set string, priority int, label string, keyword string"), "high")
    spark.createDataFrame([(0, n, _day(n / 100), bytearray(json.dumps({"link": f"link {n}", "metin": "plain"}).encode())) for n in range(60)],
                          MESSAGE_SCHEMA).coalesce(1).write.parquet(topic)
    spark.createDataFrame([(1, [f"link {n}" for n in range(30)], ["plain"] * 30, json.dumps({str(n): "dusuk" for n in range(30)}), _day(1))],
                          REPLIES_DDL).coalesce(1).write.parquet(replies)
    for ended in ([], [(_day(999),)]):
        spark.createDataFrame(ended, "at timestamp").coalesce(1).write.mode("append").parquet(marks)
        settle_severity(read_topic_folder(spark, topic), read_topic_folder(spark, replies, schema=REPLIES_DDL),
                        read_topic_folder(spark, marks, schema="at timestamp"), none, none, out, progress, parts=2, groups=3).awaitTermination()
        assert spark.read.format("statestore").load(progress).count() <= (0 if ended else 6)
    found = spark.read.parquet(out).select("msg_offset", "severity").collect()
    assert len(found) == 60 and {r[0] for r in found if r[1] == "dusuk"} == set(range(30))


def test_stored_streams_match_the_reference(spark, data_root):
    found = stream_settle_severity(spark, f"{data_root}/sf0.001")
    names, want = sql_rows(duckdb_over(f"{data_root}/sf0.001"), STREAM_SETTLE_SEVERITY_SQL)
    assert found.columns == names and multiset(rows_of(found)) == multiset(want)
