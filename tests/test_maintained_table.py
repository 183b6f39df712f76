"""The maintained table of best records: several batches, restarts, repeats and the command that runs it."""

import datetime as dt
import json

from plaintive.schemas import MESSAGE_SCHEMA
from plaintive.sources.topic import read_topic_folder
from plaintive.streaming.__main__ import main
from plaintive.streaming.best_records import compact_best_records, maintain_best_records, read_best_records

SITE = "https://www.sikayetler.example"
# Made-up complaints: (title, body, link, collection time).
EARLY = [("b", "Metin bulunamadı", f"{SITE}/acme/1", "2025-01-01 00:00:00"), ("a", "metin", f"{SITE}/acme/2", "2025-01-03 00:00:00"),
         ("x", "metin", None, "2025-01-01 00:00:00"), ("n", None, "broken-7", None)]
LATER = [("c", "gerçek metin", f"{SITE}/acme/1", "2025-02-01 00:00:00"), ("a", "metin", f"{SITE}/acme/2", "2025-01-02 00:00:00"),
         ("z", "metin", f"{SITE}/acme/2", "not a time"), ("e", " ", f"{SITE}/acme/1", "2024-01-01 00:00:00")]
BEST = {(f"{SITE}/acme/1", "acme", "c", "gerçek metin", "2025-02-01 00:00:00"), (f"{SITE}/acme/2", "acme", "a", "metin", "2025-01-02 00:00:00"),
        ("broken-7", None, "n", None, None)}


def _send(spark, folder, records, first):
    keys = ("baslik", "metin", "link", "timestamp")
    rows = [(0, first + i, dt.datetime(2025, 3, 1), bytearray(json.dumps(dict(zip(keys, r))).encode())) for i, r in enumerate(records)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _table(spark, path):
    rows = [tuple(r) for r in read_best_records(spark, path).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_restarts_batches_and_order_change_nothing(spark, tmp_path):
    topic, table, progress = (str(tmp_path / name) for name in ("topic", "table", "progress"))
    run = lambda: maintain_best_records(read_topic_folder(spark, topic, max_files_per_trigger=1), table, progress).awaitTermination()
    _send(spark, topic, LATER, 10)
    run()
    before = read_best_records(spark, table)
    old = {tuple(r) for r in before.collect()}
    _send(spark, topic, EARLY, 0)
    _send(spark, topic, LATER, 20)  # the same messages again
    run()
    assert _table(spark, table) == BEST
    assert {tuple(r) for r in before.collect()} == old  # a reader of the earlier version isn't disturbed
    run = lambda: maintain_best_records(read_topic_folder(spark, topic), table, f"{progress}-anew").awaitTermination()
    run()  # all messages once more, as when progress was lost
    assert _table(spark, table) == BEST


def test_compacting_keeps_the_table(spark, tmp_path):
    topic, table, progress = (str(tmp_path / name) for name in ("topic", "table", "progress"))
    assert read_best_records(spark, table).collect() == []
    run = lambda: maintain_best_records(read_topic_folder(spark, topic), table, progress).awaitTermination()
    _send(spark, topic, EARLY, 0)
    run()
    old = compact_best_records(spark, table)
    (tmp_path / "table").rename(tmp_path / "away")  # as between the two renames of a replacement
    assert old and read_best_records(spark, table).count() == 3
    (tmp_path / "away").rename(tmp_path / "table")
    _send(spark, topic, LATER, 10)
    run()
    assert _table(spark, table) == BEST


def test_command_works_off_a_folder_topic(spark, tmp_path):
    _send(spark, str(tmp_path / "topic"), EARLY + LATER, 0)
    paths = ["--folder", str(tmp_path / "topic"), "--out", str(tmp_path / "out"), "--checkpoint", str(tmp_path / "progress")]
    assert main(["best-records", *paths, "--once"]) == 0
    assert _table(spark, str(tmp_path / "out")) == BEST
