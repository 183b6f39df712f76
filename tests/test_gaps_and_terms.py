"""Labels still missing, terms that mark a severity, lost complaints and near-duplicate clusters, on small worked cases."""

import datetime as dt
import math
import random
import re
import unicodedata
from collections import Counter

from plaintive.operators import pages as P
from plaintive.operators import terms
from plaintive.operators.dimension import normalize_replies
from plaintive.functions.keywords import RuleSet
from plaintive.operators.similarity import minhash_signatures, near_duplicate_clusters
from plaintive.operators.terms import emerging_terms, marking_terms, terms_of
from plaintive.plans import labels

SITE = "https://www.sikayetler.example"


def _terms(text):
    """Words and pairs of one text, read character by character."""
    words, start = [], None
    text = text.lower()
    for i, c in enumerate(text + "\n"):
        inside = unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"
        if inside and start is None:
            start = i
        elif not inside and start is not None:
            words.append((start, i))
            start = None
    pairs = {text[a:d] for (a, b), (c, d) in zip(words, words[1:]) if text[b:c] == " "}
    return {text[a:b] for a, b in words} | pairs


def test_terms_of_odd_texts(spark):
    texts = ["Geç kaldı, geç kaldı", "", " - ", "a  b c", "İade é 12", "x. y z!", "  a b", "tek", " baş son "]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", terms_of("t").alias("x")).collect()
    assert {r.t: set(r.x) for r in got} == {t: _terms(t) for t in texts}


def test_marking_terms_match_a_plain_count(spark):
    rows = [("yuksek", "para iade yok"), ("yuksek", "para yok"), ("orta", "kargo geldi para"), ("dusuk", "kargo renk"),
            ("dusuk", "renk soluk"), ("dusuk", "renk soluk"), ("orta", "")]
    expected = []
    for label in ("yuksek", "dusuk"):
        own, other = ([_terms(t) for x, t in rows if (x == label) == same] for same in (True, False))
        a, b = (Counter(t for terms in side for t in terms) for side in (own, other))
        big_a, big_b = len(own), len(other)
        found = []
        for term in a:
            if a[term] * big_b > b[term] * big_a:
                n = a[term] + b[term]
                part = lambda k, whole: k * math.log(k / (whole * n / (big_a + big_b))) if k else 0
                found.append((-round(2 * (part(a[term], big_a) + part(b[term], big_b)), 9), term))
        expected += [(label, i + 1, term, a[term], b[term], -score) for i, (score, term) in enumerate(sorted(found)[:3])]
    got = marking_terms(spark.createDataFrame(rows, "severity string, clean_text string"), "severity", "clean_text", ("yuksek", "dusuk"), top=3)
    assert sorted((*r[:5], round(r[5], 9)) for r in got.collect()) == sorted(expected)
    assert marking_terms(got.filter("false").select("severity", got.term.alias("clean_text")), "severity", "clean_text", ("yuksek",)).count() == 0


def test_emerging_terms_match_a_plain_count(spark):
    random.seed(5)
    monday, words = dt.date(2025, 1, 6), ["para", "kargo", "iade", "renk", "soluk", "geç"]
    # Week 3 has no complaints, and weeks 9 to 14 leave week 15 without any before it.
    rows = [(monday + dt.timedelta(days=7 * week + random.randrange(7)), " ".join(random.choices(words[: 2 + week % 5], k=4)), random.choice(["A", "a", None]))
            for week in (0, 1, 2, 4, 5, 6, 7, 8, 15) for _ in range(6)]
    rows += [(None, "para", "A"), (monday, None, "A"), (monday, "", "A")]
    kept = [((day - monday).days // 7, _terms(text), brand) for day, text, brand in rows if day and text is not None]
    expected = []
    for week in sorted({w for w, _, _ in kept}):
        own, before = [r for r in kept if r[0] == week], [r for r in kept if week - 4 <= r[0] < week]
        found = []
        for term in {t for _, terms, _ in own for t in terms} if before else ():
            a, b = (sum(term in terms for _, terms, _ in side) for side in (own, before))
            if a * len(before) > b * len(own):
                part = lambda k, whole: k * math.log(k / (whole * (a + b) / (len(own) + len(before)))) if k else 0
                brands = {brand for _, terms, brand in own if term in terms} - {None}
                found.append((-round(2 * (part(a, len(own)) + part(b, len(before))), 9), term, a, b, len(brands)))
        expected += [(monday + dt.timedelta(days=7 * week), i + 1, term, a, b, n, -score) for i, (score, term, a, b, n) in enumerate(sorted(found)[:5])]
    got = emerging_terms(spark.createDataFrame(rows, "day date, t string, brand string"), "day", "t", "brand", top=5).collect()
    assert sorted((*r[:6], round(r[6], 9)) for r in got) == expected and len({r[0] for r in expected}) == 7


def test_weekly_terms_are_counted_without_brands(spark, monkeypatch):
    """Counts per week, term and brand would fill a task's memory; brands are needed for the best terms only."""
    plans, store = {}, terms.materialize
    monkeypatch.setattr(terms, "materialize", lambda df, name: plans.setdefault(name, df._jdf.queryExecution().optimizedPlan().toString()) and store(df, name))
    monday = dt.date(2025, 1, 6)
    rows = [(monday, "old", "A")] + [(monday + dt.timedelta(days=7), f"tie{i:02} often", f"brand{i % 3}") for i in range(30)]
    got = emerging_terms(spark.createDataFrame(rows, "day date, t string, brand string"), "day", "t", "brand", top=4).collect()
    # All pairs and words but "often" share one score, so the smallest terms win.
    assert sorted((r.rank, r.term, r.n_complaints, r.n_brands) for r in got) == [
        (1, "often", 30, 3), (2, "tie00", 1, 1), (3, "tie00 often", 1, 1), (4, "tie01", 1, 1)]
    assert "brand" not in plans["weekly-terms"].split("LogicalRDD")[0]


def test_backlog_lists_texts_without_usable_labels(spark, tmp_path):
    link = lambda n: f"{SITE}/acme/x-{n}"
    raw = [(None, "para yok", link(1), None), (None, "para  yok", link(2), None), (None, "avukat", link(3), None),
           (None, "   ", link(4), None), (None, "tamam", link(5), None), (None, None, link(6), None)]
    spark.createDataFrame(raw, "title string, body string, link string, collected_at string").write.parquet(f"{tmp_path}/raw_complaints.parquet")
    spark.createDataFrame([(1, "severity_high", 1, "yuksek", "avukat")], "rule_id int, rule_set string, priority int, label string, keyword string") \
        .write.parquet(f"{tmp_path}/keyword_rules.parquet")
    known = [("para yok", None, "API_Hata_Kodu_503"), ("para yok", "orta", "Unclassified"), ("tamam", "HIGH", "Empathy"),
             ("tamam", "dusuk", None), ("none of them", "orta", "Empathy")]
    spark.createDataFrame(known, "clean_text string, severity string, servqual_dimension string").write.parquet(f"{tmp_path}/text_labels.parquet")
    got = sorted(tuple(r) for r in labels.label_backlog(spark, str(tmp_path)).collect())
    assert got == [("avukat", 1, False, True), ("para yok", 2, False, True)]


def test_call_without_status_is_a_failure(spark):
    calls = spark.createDataFrame([(1, 1, "x", None, "Empathy", None), (2, 2, "x", 200, "Empathy", None), (3, 3, "x", 503, "Empathy", None),
                                   (4, 4, "x", None, None, "Timeout")],
                                  "call_id bigint, request_id bigint, link string, http_status int, reply string, error string")
    got = normalize_replies(calls, RuleSet("dimension", ((1, "Empathy", "empathy"),))).collect()
    assert {r.call_id: r.servqual_dimension for r in got} == {1: "API_Hata_Kodu_", 2: "Empathy", 3: "API_Hata_Kodu_503", 4: "Baglanti_Hatasi_Timeout"}


def test_lost_complaints_and_their_stored_texts(spark):
    page = lambda text: f'<div class="complaint-detail-description">{text}</div>'
    ledger = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("",), ("d",)], "link string")
    raw = spark.createDataFrame([("b", "Metin bulunamadı"), ("c", " "), ("c", "gerçek"), ("e", None), (None, None), ("f", "metin")], "link string, body string")
    details = spark.createDataFrame(
        [("a", "2025-01-01", page("eski")), ("a", "2025-01-02", page("yeni b")), ("a", "2025-01-02", page("yeni a")), ("a", "2025-01-03", None),
         ("b", "2025-01-01", page("Bağlantı Hatası")), ("c", "2025-01-01", page("x"))], "url string, day string, html string") \
        .selectExpr("url", "cast(day as timestamp) as fetched_at", "html")
    got = {r.link: (r.problem, r.body) for r in P.lost_complaints(ledger, raw, details).collect()}
    assert got == {"a": ("no_record", "yeni a"), "b": ("no_text", None), "d": ("no_record", None), "e": ("no_text", None)}


def test_clusters_of_slightly_changed_texts(spark):
    words = lambda seed: [f"w{seed}x{i * i % 97}y{i}" for i in range(60)]  # made-up words
    rows = []
    for seed in range(12):
        base = words(seed)
        rows.append((f"{seed:02}-a", " ".join(base)))
        rows.append((f"{seed:02}-b", " ".join(base).upper()))
        rows.append((f"{seed:02}-c", " ".join([*base[:59], "last"])))
        rows.append((f"{seed:02}-d", " ".join([*base[:20], *reversed(base[20:])])))
    rows += [("one", "kısa"), ("two", "Kısa"), ("three", "kısa metin")]

    def shingles(text):
        w = re.split(" ", text.lower())
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))}

    sets = {k: shingles(t) for k, t in rows}
    alike = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    got = {r.id: (r.cluster_id, r.cluster_size) for r in near_duplicate_clusters(spark.createDataFrame(rows, "id string, t string"), "id", "t").collect()}
    assert len(got) == len(rows) and len(alike) == 37
    assert sum(got[a][0] == got[b][0] for a, b in alike) >= 0.9 * len(alike)
    assert all(got[a][0] != got[b][0] for a in got for b in got if a < b and not sets[a] & sets[b])
    assert got["one"] == got["two"] == ("one", 2) and got["three"] == ("three", 1) and got["03-d"] == ("03-d", 1)
    assert Counter(c for c, _ in got.values()) == {c: n for c, n in got.values()}


def test_variants_share_the_cluster_of_their_original(spark):
    def variant(seed):  # made-up words, 3% of them changed
        pick, words = random.Random(seed), [f"w{i * 7919 % 1009}" for i in range(200)]
        for i in pick.sample(range(200), 6):
            words[i] = f"new{pick.randrange(10**6)}"
        return " ".join(words)

    rows = [(i, variant(i) if i != 150 else " ".join(f"w{i * 7919 % 1009}" for i in range(200))) for i in range(300)]
    clusters = {r.id: r.cluster_id for r in near_duplicate_clusters(spark.createDataFrame(rows, "id int, t string"), "id", "t").collect()}
    assert sum(c == clusters[150] for c in clusters.values()) >= 0.9 * 300


def test_sets_are_hashed_where_they_lie(spark):
    sets = spark.createDataFrame([(1, ["a b c", "b c d"]), (2, ["b c d", "a b c"]), (3, ["x"])], "set_id bigint, sh array<string>")
    signed = minhash_signatures(sets, 20)
    assert "Exchange" not in signed._jdf.queryExecution().executedPlan().toString()
    found = {r.set_id: r.sig for r in signed.collect()}
    assert len(found[1]) == 20 and found[1] == found[2] and not set(found[1]) & set(found[3])
