"""Streams over a folder of message files: restarts from the same checkpoint neither lose nor repeat rows."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from plaintive.schemas import MESSAGE_SCHEMA
from plaintive.sources.topic import read_topic_folder
from plaintive.streaming import ingest as S
from plaintive.functions.keywords import load_rule_set

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def _msg(link, body="metin", ts="2025-01-01 09:00:00"):
    # A made-up complaint message on the wire.
    return json.dumps({"baslik": "t", "metin": body, "link": link, "timestamp": ts}, ensure_ascii=False).encode()


def _write(spark, folder, name, rows):
    df = spark.createDataFrame([(p, o, T0 + dt.timedelta(minutes=m), bytearray(v) if v is not None else None)
                                for p, o, m, v in rows], MESSAGE_SCHEMA)
    staging = f"{folder}-staging/{name}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def topic(spark, tmp_path):
    # Made-up topic files, with a repeated message, a non-JSON value and an empty one.
    folder = str(tmp_path / "topic")
    _write(spark, folder, "f1", [(0, 0, 0, _msg("https://h/acme/1")), (0, 1, 5, _msg("https://h/acme/1")),
                                 (1, 0, 61, _msg("https://h/beta/2", "Metin bulunamadı")), (1, 1, 62, b"oops"),
                                 (1, 2, 63, None)])
    return folder


def _add_second_file(spark, folder):
    _write(spark, folder, "f2", [(0, 2, 120, _msg("https://h/beta/2")), (0, 3, 121, _msg("https://h/Gamma/3", ts="2024-12-30 00:00:00"))])


def _stream(spark, folder):
    return read_topic_folder(spark, folder, "*.parquet")


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_append_ingest_restarts_without_loss_or_repeats(spark, topic, tmp_path):
    out, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    _run(S.ingest_append(_stream(spark, topic), out, ckpt))
    assert spark.read.parquet(out).count() == 5
    _add_second_file(spark, topic)
    _run(S.ingest_append(_stream(spark, topic), out, ckpt))
    rows = spark.read.parquet(out)
    assert rows.count() == 7 and rows.select("topic_partition", "msg_offset").distinct().count() == 7
    assert rows.filter(F.col("link").isNull()).count() == 2


def test_dedup_links_across_restarts(spark, topic, tmp_path):
    out, ckpt = str(tmp_path / "links"), str(tmp_path / "ckpt")
    _run(S.dedup_links(_stream(spark, topic), out, ckpt))
    _add_second_file(spark, topic)
    _run(S.dedup_links(_stream(spark, topic), out, ckpt))
    links = sorted(r.link for r in spark.read.parquet(out).collect())
    assert links == ["https://h/Gamma/3", "https://h/acme/1", "https://h/beta/2"]


def test_hourly_counts_accumulate_across_restarts(spark, topic, tmp_path):
    out, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    _run(S.brand_hourly_counts(_stream(spark, topic), out, ckpt))
    _add_second_file(spark, topic)
    _run(S.brand_hourly_counts(_stream(spark, topic), out, ckpt))
    got = {(r.window_start, r.brand): r.n_messages
           for r in S.hourly_counts(spark, out).collect()}
    assert got == {(dt.datetime(2025, 1, 1, 10), "acme"): 2, (dt.datetime(2025, 1, 1, 11), "beta"): 1,
                   (dt.datetime(2025, 1, 1, 12), "beta"): 1, (dt.datetime(2025, 1, 1, 12), "Gamma"): 1}


def test_sector_totals_and_quarantine(spark, topic, tmp_path):
    rules = spark.createDataFrame([(1, "sector", 1, "Beta", "beta")],
                                  "rule_id int, rule_set string, priority int, label string, keyword string")
    out, ckpt = str(tmp_path / "sectors"), str(tmp_path / "ckpt")
    _run(S.sector_link_counts(_stream(spark, topic), load_rule_set(rules, "sector"), out, ckpt))
    _add_second_file(spark, topic)
    _run(S.sector_link_counts(_stream(spark, topic), load_rule_set(rules, "sector"), out, ckpt))
    totals = {r.sector: (r.n_messages, r.n_links) for r in S.sector_running_totals(spark, out).collect()}
    assert totals == {"Beta": (2, 1), "Diğer / Sektör Belirlenemedi": (3, 2)}
    raw, quarantine = str(tmp_path / "ok"), str(tmp_path / "bad")
    _run(S.route_records(_stream(spark, topic), raw, quarantine, str(tmp_path / "ckpt2")))
    bad = {(r.topic_partition, r.msg_offset): r.status for r in spark.read.parquet(quarantine).collect()}
    assert bad == {(1, 1): "undecodable", (1, 2): "undecodable", (0, 3): "late"}
    assert spark.read.parquet(raw).count() == 4


def test_batch_folders_are_replaced_on_replay(spark, tmp_path):
    write = S.replace_batch_folder(str(tmp_path / "out"))
    batch = spark.createDataFrame([(1,), (2,)], "x int")
    write(batch, 0)
    write(batch, 0)
    write(batch.filter("x > 5"), 1)
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.count() == 2 and [r.batch_id for r in out.select("batch_id").distinct().collect()] == [0]
    assert {r.batch_id: r.n_rows for r in S.batch_counts(spark, str(tmp_path / "out")).collect()} == {0: 2}


def test_batched_ingest_on_a_processing_time_trigger(spark, topic, tmp_path):
    out, ckpt = str(tmp_path / "batches"), str(tmp_path / "ckpt")
    q = S.ingest_batched(_stream(spark, topic), out, ckpt, every="5 seconds")
    q.processAllAvailable()
    q.stop()
    first = S.observed_counts(q)
    assert [n for _, n in first if n > 0] == [5]
    _add_second_file(spark, topic)
    q = S.ingest_batched(_stream(spark, topic), out, ckpt, every="5 seconds")
    q.processAllAvailable()
    q.stop()
    rows = spark.read.parquet(out)
    assert rows.count() == 7 and rows.select("topic_partition", "msg_offset").distinct().count() == 7
    assert sorted(n for _, n in S.batch_counts(spark, out).select("batch_id", "n_rows").collect()) == [2, 5]


def test_new_links_against_the_ledger_across_restarts(spark, topic, tmp_path):
    ledger = spark.createDataFrame([("https://h/beta/2",)], "link string")
    out, ckpt = str(tmp_path / "links"), str(tmp_path / "ckpt")
    _run(S.new_links_vs_ledger(_stream(spark, topic), ledger, out, ckpt))
    _add_second_file(spark, topic)
    _run(S.new_links_vs_ledger(_stream(spark, topic), ledger, out, ckpt))
    assert sorted(r.link for r in spark.read.parquet(out).collect()) == ["https://h/Gamma/3", "https://h/acme/1"]


def test_raw_folder_written_by_both_sinks_is_read_whole(spark, topic, tmp_path):
    from plaintive.sources.tables import read_parquet_tree
    raw = str(tmp_path / "raw")
    _run(S.ingest_append(_stream(spark, topic), raw, str(tmp_path / "ckpt-a")))
    q = S.ingest_batched(_stream(spark, topic), raw, str(tmp_path / "ckpt-b"), every="5 seconds")
    q.processAllAvailable()
    q.stop()
    assert spark.read.parquet(raw).count() == 5
    assert read_parquet_tree(spark, raw).count() == 10


def test_an_empty_topic_gives_empty_results(spark, tmp_path):
    empty = str(tmp_path / "no-messages")
    os.makedirs(empty)
    raw, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    _run(S.ingest_append(_stream(spark, empty), raw, ckpt))
    assert S.read_sink(spark, raw, S.RAW_DDL).count() == 0
    _run(S.brand_hourly_counts(_stream(spark, empty), str(tmp_path / "totals"), str(tmp_path / "ckpt2")))
    totals = S.hourly_counts(spark, str(tmp_path / "totals"))
    assert totals.count() == 0 and totals.columns == ["window_start", "brand", "n_messages"]


STREAMS = ["ingest_topic_append", "stream_dedup_links", "stream_new_links_vs_ledger", "stream_severity_triage", "stream_brand_hourly_counts",
           "stream_sector_running_totals", "stream_sentinel_alerts", "stream_quarantine_bad_records", "ingest_topic_batched"]


@pytest.mark.parametrize("name", STREAMS)
def test_a_folder_of_part_files_gives_the_rows_of_one_file(spark, data_root, tmp_path, name):
    from plaintive.plans import streams
    source = f"{data_root}/sf0.001"
    for table in ("keyword_rules", "seen_links"):
        shutil.copy(f"{source}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    spark.read.parquet(f"{source}/complaint_messages.parquet").repartition(3).write.parquet(f"{tmp_path}/complaint_messages.parquet")
    keys = ["link"] if name in ("stream_dedup_links", "stream_new_links_vs_ledger") else None  # which copy of a link comes first may differ
    rows = [sorted((tuple(r) for r in (df.select(*keys) if keys else df).collect()), key=str)
            for df in (getattr(streams, name)(spark, folder) for folder in (source, str(tmp_path)))]
    assert rows[0] == rows[1] and (rows[0] or name == "stream_sentinel_alerts")
