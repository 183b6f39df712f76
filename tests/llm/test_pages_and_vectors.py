"""Archives by exact round trip and damaged files, vector search by brute force. All rows are made up for the tests."""

import base64
import hashlib
import io
import random

import numpy as np
from pyspark.sql import functions as F

from plaintive.llm import topk, warc


def test_pages_survive_a_round_trip(spark):
    pages = {1: "<p>one</p>", 2: "<p>ünï 日本</p>", 3: "<p>one</p>", 4: None, 5: "", 6: "x" * 700_000, 7: "<p>one</p>", 8: "\r\n\r\nWARC/1.1\r\n"}
    table = spark.createDataFrame([(i, f"http://a.example/{i} x" if i != 2 else None, t, "extra") for i, t in pages.items()],
                                  "page_id bigint, url string, html string, original string").repartition(3)
    manifest = warc.write_archives(table, "page_id", "url", "html", file_bytes=200)
    rows = {int(r["record_id"].split(":")[-1]): r for r in warc.read_archives(spark, manifest, keep_payload=True).collect()}
    assert set(rows) == set(pages) and not any(r["problem"] for r in rows.values())
    for i, text in pages.items():
        payload = (text or "").encode()
        largest = max(k for k, t in pages.items() if (t or "") == (text or ""))
        r = rows[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if i == largest else ("revisit", f"urn:page:{largest}"))
        assert r["payload"] == (payload if i == largest else None)
    empty = warc.write_archives(table.limit(0), "page_id", "url", "html")
    assert warc.read_archives(spark, empty).count() == 0


def test_damaged_archives_are_reported():
    good = [warc.record(f"urn:page:{i}", "http://a.example", "2025-01-01T00:00:00Z", b"payload %d" % i, None) for i in range(3)]
    read = lambda data: [r["problem"] for r in warc.read_records(io.BytesIO(data))]
    members = [warc.gzip_member(x) for x in good]
    assert read(b"".join(members)) == [None] * 3
    assert read(members[0] + warc.gzip_member(good[1].replace(b"payload 1", b"payload 9")) + members[2])[1] is not None
    assert read(members[0] + members[1][:-20])[1] is not None
    assert read(members[0] + warc.gzip_member(good[1][:-9]) + members[2])[1] is not None
    assert read(b"") == [] and read(b"no archive")[0] is not None


def test_records_that_end_anywhere_around_a_chunk_are_sound(monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 512)
    sizes = range(600)
    archive = b"".join(warc.gzip_member(warc.record(f"urn:page:{n}", "http://a.example", "2025-01-01T00:00:00Z", b"x" * n, None)) for n in sizes)
    found = list(warc.read_records(io.BytesIO(archive)))
    assert [r["payload_bytes"] for r in found] == list(sizes) and not any(r["problem"] for r in found)


def test_reading_goes_on_after_a_record_with_a_wrong_head():
    good = warc.record("urn:page:1", "http://a.example", "2025-01-01T00:00:00Z", b"payload", None)
    wrong = [b"WARC/1.1\r\nX: " + b"y" * (3 << 20) + good[8:], good.replace(b"Content-Length", b"Content-Width", 1), good[:-9]]
    found = [r["problem"] for r in warc.read_records(io.BytesIO(b"".join(warc.gzip_member(x) for x in [*wrong, good])))]
    assert len(found) == 4 and all(found[:3]) and found[3] is None


def brute(vectors, query, k):
    scores = [(-int(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query and len(v) == len(vectors[query])]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_search_is_exact_with_ties_and_odd_vectors(spark):
    pick = random.Random(4)
    raw = {i: [pick.choice([-0.5, -0.01, 0.0, 0.2, 0.7]) for _ in range(4)] for i in range(400)}  # many ties
    raw |= {1000: [1e6, -3.0, 0.1, 2.0], 1001: [0.5, 0.5], 1002: [0.1, 0.9]}
    odd = {2000: None, 2001: [0.1, None, 0.2, 0.3], 2002: [float("nan")] * 4, 2003: [float("inf"), 0.0, 0.0, 0.0], 2004: [], None: [0.1] * 4}
    table = spark.createDataFrame([(i, v, 1) for i, v in [*raw.items(), *odd.items()]], "vec_id bigint, v array<double>, score int")
    vectors = {i: np.floor(np.array(v) * 256).astype(np.int64) for i, v in raw.items()}
    found = topk.nearest(table, F.col("vec_id") % 50 == 0, "vec_id", "v", k=5, rows_per_cell=90, queries_per_cell=3).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["neighbor_id"], r["score"]))
    assert got == {i: brute(vectors, i, 5) for i in vectors if i % 50 == 0}
    assert topk.nearest(table.limit(0), F.lit(True), "vec_id", "v").count() == 0


def test_blocks_of_rows_give_the_brute_force_result():
    pick = np.random.default_rng(5)
    rows, ids = np.floor(pick.normal(0, 32, (5000, 64))).astype(np.int64), pick.permutation(5000)
    which, found, scores = topk.best_rows(ids[:20], rows[:20], ids, rows, 5)
    vectors = dict(zip(ids.tolist(), rows))
    for q in range(20):
        assert list(zip(found[which == q].tolist(), scores[which == q].tolist())) == brute(vectors, int(ids[q]), 5)
