"""Exact round trips and brute-force checks on the stored tables."""

import os

from pyspark.sql import functions as F

from plaintive.functions.wire import decode_value
from plaintive.plans import analytics, topic
from plaintive.operators import complaints as C

from .helpers import multiset, rows_of


def test_published_messages_and_archive_lines_decode_to_the_raw_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.01")
    raw = rows_of(spark.read.parquet(f"{folder}/raw_complaints.parquet"))
    for df, col in ((topic.publish_records_to_topic(spark, folder), "value"),
                    (topic.archive_records_jsonl(spark, folder), "line")):
        lines = [r[0] for r in df.collect()]
        assert all("\n" not in x and x.startswith('{"baslik":') for x in lines)
        back = df.select(decode_value(F.col(col).cast("binary")).alias("r")).select("r.*")
        assert multiset(rows_of(back)) == multiset(raw)


def _shingles(text):
    words = text.lower().split(" ")
    return frozenset([" ".join(words)] if len(words) < 3 else [" ".join(words[i:i + 3]) for i in range(len(words) - 2)])


def test_near_duplicates_on_stored_complaints(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = C.clean(spark.read.parquet(f"{folder}/raw_complaints.parquet")).filter(
        F.col("link").isNotNull() & F.col("clean_text").isNotNull()).select("link", "clean_text").collect()
    sets = {r.link: _shingles(r.clean_text) for r in docs}
    by_set = {}
    for link, s in sets.items():
        by_set.setdefault(s, []).append(link)
    distinct = list(by_set)
    truth = set()
    for i, a in enumerate(distinct):
        for b in distinct[i:]:
            if a is b:
                sim = 1.0
            else:
                inter = len(a & b)
                if inter == 0:
                    continue
                sim = inter / (len(a) + len(b) - inter)
            if sim >= 0.8:
                for x in by_set[a]:
                    for y in by_set[b]:
                        if x < y or (a is not b and y < x):
                            truth.add((min(x, y), max(x, y)))
    rows = analytics.near_duplicate_complaints(spark, folder).collect()
    got = {(r.link_a, r.link_b): r.similarity for r in rows}
    assert len(got) == len(rows)
    for (a, b), sim in got.items():
        sa, sb = sets[a], sets[b]
        assert a < b and abs(sim - len(sa & sb) / len(sa | sb)) < 1e-12 and sim >= 0.8
    assert len(truth & set(got)) >= 0.9 * len(truth)
