"""Estimates, samples, clusters, near duplicates and classifiers checked against exact brute force."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plaintive.operators import similarity
from plaintive.operators.graph import connected_components
from plaintive.operators.similarity import near_duplicate_pairs
from plaintive.plans import analytics as A
from plaintive.schemas import CORE_DIMENSIONS, SEVERITY_LABELS

from .helpers import duckdb_over


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def labeled(spark, folder):
    return spark.read.parquet(f"{folder}/labeled_complaints.parquet").toPandas()


def test_distinct_brand_estimates(spark, folder):
    con = duckdb_over(folder)
    from plaintive.plans.reports import SECTOR_REPORT_SQL
    exact = {s: n for s, n, _ in con.execute(SECTOR_REPORT_SQL.replace("LIMIT 50", "")).fetchall()}
    got = {r.sector: r.n_brands_est for r in A.approx_distinct_brands_per_sector(spark, folder).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert got[s] == n if n < 100 else abs(got[s] - n) <= 0.05 * n


def test_heavy_hitters(spark, folder, labeled):
    n = len(labeled)
    counts = Counter(b for b in labeled["brand"] if b is not None)
    got = {r.brand: r.est_count for r in A.approx_top_brands(spark, folder).collect()}
    for b, c in counts.items():
        if c >= 0.01 * n:
            assert b in got
        if c < 0.005 * n:
            assert b not in got
    for b, est in got.items():
        assert abs(est - counts[b]) <= 0.001 * n


def test_heavy_hitters_with_a_hot_value_and_tiny_summaries(spark):
    from plaintive.operators.estimates import heavy_hitters
    rows = [("hot",)] * 3000 + [(f"b{i % 700}",) for i in range(6000)] + [(None,)] * 100
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "brand string").repartition(6)
    got = {r.brand: r.est_count for r in heavy_hitters(df, "brand", support=0.05, max_error=0.01).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 0.01 * len(rows)


def test_lag_quantiles_have_bounded_rank_error(spark, folder):
    from plaintive.operators.topic import with_lag
    lags = with_lag(spark.read.parquet(f"{folder}/complaint_messages.parquet")).toPandas()
    by_day = lags.groupby("day")["lag_seconds"].apply(sorted).to_dict()
    for r in A.approx_lag_quantiles(spark, folder).collect():
        values = by_day[r.day]
        n = len(values)
        assert r.n_messages == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            tol = max(1.0, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= tol + 1e-9


def test_sample_is_reproducible_and_sized(spark, folder, labeled):
    a = sorted(map(tuple, A.sample_for_review(spark, folder).collect()), key=str)
    b = sorted(map(tuple, A.sample_for_review(spark, folder).collect()), key=str)
    assert a == b
    for label in SEVERITY_LABELS:
        n = int((labeled["severity"] == label).sum())
        k = sum(1 for r in a if r[2] == label)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert all(r[2] in SEVERITY_LABELS for r in a)


def _union_find(edges, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in nodes}


def test_connected_components_on_chains_and_hubs(spark):
    rng = random.Random(3)
    chain = [(f"c{i:05d}", f"c{i + 1:05d}") for i in range(300)]
    hub = [("h0", f"h{i}") for i in range(1, 400)]
    noise = [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(150)]
    edges = chain + hub + noise + [("c00150", "h7")]
    nodes = {x for e in edges for x in e}
    expected = _union_find(edges, nodes)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    non_trivial = {x for x in nodes if any(x in e and e[0] != e[1] for e in edges)}
    assert set(got) == non_trivial
    assert all(got[x] == expected[x] for x in non_trivial)


def test_duplicate_clusters_match_union_find(spark, folder, labeled):
    rows = labeled[labeled["link"].notna() & (labeled["clean_text"] != "")]
    by_text = defaultdict(set)
    for link, text in zip(rows["link"], rows["clean_text"]):
        by_text[text].add(link)
    nodes = set(rows["link"])
    edges = [(min(ls), x) for ls in by_text.values() for x in ls]
    comp = _union_find(edges, nodes)
    sizes = Counter(comp.values())
    got = {r.link: (r.cluster_id, r.cluster_size) for r in A.duplicate_complaint_clusters(spark, folder).collect()}
    assert got == {x: (comp[x], sizes[comp[x]]) for x in nodes}


def _shingles(text):
    words = text.lower().split(" ")
    return {" ".join(words)} if len(words) < 3 else {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(60)]
    base = [[rng.choice(vocab) for _ in range(40)] for _ in range(25)]
    docs = []
    for i, words in enumerate(base):
        docs.append((f"d{i:03d}a", " ".join(words)))
        near = list(words)
        near[rng.randrange(40)] = "zz"
        docs.append((f"d{i:03d}b", " ".join(near)))
        docs.append((f"d{i:03d}c", " ".join(words).upper()))
    docs += [("e1", ""), ("e2", ""), ("s1", "iki kelime"), ("s2", "İki kelime")]
    df = spark.createDataFrame(docs, "link string, clean_text string")
    rows = near_duplicate_pairs(df, "link", "clean_text").collect()
    got = {(r.link_a, r.link_b): r.similarity for r in rows}
    assert len(got) == len(rows)
    sets = {k: _shingles(t) for k, t in docs}
    truth = {}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                truth[(a, b)] = j
    assert all(p in truth and abs(got[p] - truth[p]) < 1e-12 for p in got)
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)
    assert ("e1", "e2") in got and ("s1", "s2") not in got


def test_texts_with_common_phrases_are_not_moved_for_each_pair(spark, monkeypatch):
    stored, store = {}, similarity.materialize
    monkeypatch.setattr(similarity, "materialize", lambda df, name: stored.setdefault(name, store(df, name)))
    # Made-up texts: each two share half their words, so hundreds of pairs meet in a bucket.
    docs = [(f"d{i:03d}", " ".join([f"common{j}" for j in range(20)] + [f"own{i}x{j}" for j in range(21)])) for i in range(250)]
    docs += [("copy1", docs[0][1].upper()), ("copy2", docs[0][1]), ("near", docs[1][1] + " end")]
    got = {tuple(r) for r in near_duplicate_pairs(spark.createDataFrame(docs, "link string, clean_text string"), "link", "clean_text").collect()}
    assert got == {("copy1", "copy2", 1.0), ("copy1", "d000", 1.0), ("copy2", "d000", 1.0), ("d001", "near", 39 / 40)}
    a, b = (stored["shared-bands"].select("key", F.col("set_id").alias(x)) for x in "ab")
    met = a.join(b, "key").filter("a < b").select("a", "b").distinct().count()
    assert met > 200 and stored["close-pairs"].count() < met / 4


def test_large_groups_of_copies_are_paired_in_parts(spark):
    members = spark.createDataFrame([(s, f"{s}-{i}", n) for s, n in ((1, 23), (2, 1), (3, 4)) for i in range(n)], "set_id bigint, id string, copies bigint")
    got = [tuple(sorted(r)) for r in similarity.copy_pairs(members, part=5).collect()]
    assert sorted(got) == sorted(tuple(sorted((f"{s}-{i}", f"{s}-{j}"))) for s, n in ((1, 23), (3, 4)) for i in range(n) for j in range(i))


@pytest.mark.parametrize("query,label,labels,floor", [
    (A.train_severity_classifier, "severity", SEVERITY_LABELS, 0.62),
    (A.train_dimension_classifier, "servqual_dimension", CORE_DIMENSIONS, 0.55)])
def test_classifiers_beat_the_floor_on_held_out_rows(spark, folder, labeled, query, label, labels, floor):
    pred = {r[0]: r[1] for r in query(spark, folder).collect()}
    held = labeled[labeled[label].isin(labels) & (labeled["clean_text"].str.len() % 5 == 0)]
    assert set(pred) == set(held["clean_text"])
    assert all(p in labels for p in pred.values())
    accuracy = sum(pred[t] == y for t, y in zip(held["clean_text"], held[label])) / len(held)
    assert accuracy >= floor


def test_sample_does_not_depend_on_partitioning(spark, folder):
    key, samples = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    try:
        for size in ("64k", "1m", "128m"):
            spark.conf.set(key, size)
            samples.append(sorted(map(str, A.sample_for_review(spark, folder).collect())))
    finally:
        spark.conf.set(key, before)
    assert samples[0] and samples[0] == samples[1] == samples[2]
