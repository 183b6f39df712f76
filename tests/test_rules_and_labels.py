"""Keyword rules, severity triage and batching, reply unpacking, dimensions, dedup and re-attachment."""

import pytest
from pyspark.sql import functions as F

from plaintive.functions.keywords import classify, load_rule_set
from plaintive.operators import complaints as C
from plaintive.operators import dimension as D
from plaintive.operators import reattach as RA
from plaintive.operators import sectors as S
from plaintive.operators import severity as SV

RULES = [
    # (rule_id, rule_set, priority, label, keyword): a small lexicon made up for the tests.
    (1, "sector", 1, "Market", "market"),
    (2, "sector", 2, "Telekom", "net"),
    (3, "sector", 3, "Kargo", "kargo"),
    (4, "sector", 4, "Eglence", "netizle"),
    (5, "sector", 5, "Yemek", "et"),
    (10, "severity_high", 1, "yuksek", "mahkeme"),
    (11, "severity_high", 1, "yuksek", "zarar"),
    (12, "severity_high", 1, "yuksek", "haciz"),
    (13, "severity_low", 1, "dusuk", "bilgi almak"),
    (20, "dimension", 1, "Reliability", "reliability"),
    (21, "dimension", 1, "Reliability", "güvenilir"),
    (22, "dimension", 2, "Responsiveness", "cevap"),
    (23, "dimension", 3, "Assurance", "guven"),
    (24, "dimension", 4, "Empathy", "empathy"),
    (25, "dimension", 4, "Empathy", "empati"),
    (26, "dimension", 5, "Tangibles", "fiziksel"),
]


RULES_DDL = "rule_id int, rule_set string, priority int, label string, keyword string"


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, RULES_DDL)


def padded(spark, n):
    """The same rules among ``n`` more of each set, made up so that they match nothing."""
    more = [(1000 + i, s, 9, "none", f"unused{i}") for i in range(n) for s in ("sector", "severity_high", "severity_low")]
    return spark.createDataFrame(RULES + more, RULES_DDL)


@pytest.mark.parametrize("more", [0, 774, 5000])
def test_sector_first_rule_wins_in_a_lexicon_of_any_size(spark, more):
    rs = load_rule_set(padded(spark, more), "sector")
    brands = ["acme-kargo", "ACME-KARGO", "kargo-market", "netizle-x", "petrol", "zzz?x=1", "", None, "  Kargo "]
    df = spark.createDataFrame([(b,) for b in brands], "brand string")
    got = {r.brand: r.sector for r in S.add_sector(df, rs).collect()}
    fallback = "Diğer / Sektör Belirlenemedi"
    assert got == {"acme-kargo": "Kargo", "ACME-KARGO": "Kargo", "kargo-market": "Market", "netizle-x": "Telekom",
                   "petrol": "Yemek", "zzz?x=1": fallback, "": fallback, None: fallback, "  Kargo ": "Kargo"}


def test_sector_totals_count_raw_brands_case_sensitively(spark, rules):
    rs = load_rule_set(rules, "sector")
    df = spark.createDataFrame([("acme-kargo",), ("ACME-KARGO",), (None,), (None,), ("x",)], "brand string")
    got = {r.sector: (r.n_brands, r.n_complaints) for r in S.sector_totals(df, rs).collect()}
    assert got == {"Kargo": (2, 2), "Diğer / Sektör Belirlenemedi": (1, 3)}


@pytest.mark.parametrize("more", [0, 774, 5000])
def test_severity_rule(spark, more):
    high, low = load_rule_set(padded(spark, more), "severity_high"), load_rule_set(padded(spark, more), "severity_low")
    # Made-up complaint texts.
    texts = ["Mahkemeye gideceğim", "zararsız bir hata", "bilgi almak istiyorum",
             "avukat için mahkeme bilgi almak istiyorum", "paket geç geldi", "", "HACİZ", "haciz"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, clean_text string")
    got = [r.rule_decision for r in SV.rule_decision(df, "clean_text", high, low).orderBy("i").collect()]
    assert got == ["yuksek", "yuksek", "dusuk", "llm", "llm", "llm", "llm", "yuksek"]


@pytest.mark.parametrize("n", [0, 1, 50, 51, 120])
@pytest.mark.parametrize("n_buckets", [1, 8])
def test_batches_hold_every_row_once(spark, n, n_buckets):
    df = spark.createDataFrame([(f"l{i:04d}", f"metin {i}\nikinci satır") for i in range(n)], "link string, clean_text string")
    batches = SV.batch_prompts(df, size=50, n_buckets=n_buckets).collect()
    assert len(batches) == -(-n // 50)
    links = [x for b in batches for x in b.links]
    assert sorted(links) == sorted(f"l{i:04d}" for i in range(n))
    for b in batches:
        assert 1 <= b.n_rows <= 50 and b.n_rows == len(b.links) == len(b.texts)
        body = "".join(f"\n{i}: {t}" for i, t in enumerate(b.texts))
        assert b.prompt.endswith(body) and "yuksek" in b.prompt and "dusuk" in b.prompt


def test_batches_are_deterministic_across_buckets(spark):
    df = spark.createDataFrame([(f"l{i}", "t") for i in range(500)], "link string, clean_text string")
    a = sorted((r.batch_id, tuple(r.links)) for r in SV.batch_prompts(df, n_buckets=7).collect())
    b = sorted((r.batch_id, tuple(r.links)) for r in SV.batch_prompts(df.repartition(13), n_buckets=7).collect())
    assert a == b and sum(len(x[1]) for x in a) == 500
    assert [len(x[1]) for x in a] == [50] * 10 and [x[0] for x in a] == list(range(10))


REPLIES = [
    ('{"0":"yuksek","1":"dusuk"}', [("yuksek", "model"), ("dusuk", "model")]),
    ('Sonuç:\n```json\n{"0": "yuksek",\n"1": "dusuk"}\n```\nBaşka?', [("yuksek", "model"), ("dusuk", "model")]),
    ('{"1":"dusuk","9":"yuksek"}', [("orta", "fallback"), ("dusuk", "model")]),
    ("no braces", [("orta", "fallback")] * 2),
    ("{broken}", [("orta", "fallback")] * 2),
    ("{'0': 'yuksek'}", [("orta", "fallback")] * 2),
    (None, [("orta", "fallback")] * 2),
    ('{"0":"HIGH","1":null}', [("orta", "fallback")] * 2),
    ('{"0":" orta ","1":5}', [("orta", "fallback")] * 2),
    ('{"0":"dusuk"} and {"1":"dusuk"}', [("orta", "fallback")] * 2),
    ('{"0":"orta","1":"yuksek","extra":"x"}', [("orta", "model"), ("yuksek", "model")]),
]


def test_unpack_replies(spark):
    # Made-up model replies covering the failure shapes.
    rows = [(i, ["a", "b"], ["t0", "t1"], r) for i, (r, _) in enumerate(REPLIES)]
    df = spark.createDataFrame(rows, "batch_id bigint, links array<string>, texts array<string>, reply string")
    got = {(r.batch_id, r.position): (r.severity, r.severity_source, r.link, r.clean_text)
           for r in SV.unpack_replies(df).collect()}
    for i, (_, expected) in enumerate(REPLIES):
        for pos, (sev, src) in enumerate(expected):
            assert got[(i, pos)] == (sev, src, "ab"[pos], f"t{pos}"), (REPLIES[i][0], pos)


def test_dimension_labels(spark, rules):
    dims = load_rule_set(rules, "dimension")
    calls = [  # (call_id, request_id, attempt, status, reply, error, text_sent): made-up calls
        (1, 1, 1, 200, "RELIABILITY.", None, "x"), (2, 2, 1, 200, "Empathy or Reliability", None, "x"),
        (3, 3, 1, 200, "güvenilir", None, "x"), (4, 4, 1, 200, "guvenilir", None, "x"),
        (5, 5, 1, 200, "Cevap: Empathy", None, "x"), (6, 6, 1, 200, "  Fiziksel\n", None, "x"),
        (7, 7, 1, 200, "No idea at all, sorry friend", None, "x"), (8, 8, 1, 503, '{"error":"busy"}', None, "x"),
        (9, 9, 1, None, None, "ReadTimeout", "x"), (10, 9, 2, None, None, "ReadTimeout", "x"),
        (11, 9, 3, 200, "Empathy", None, "x"), (12, 12, 1, 200, None, None, "x"), (13, 13, 1, 200, "Empathy", None, " \t"),
    ]
    df = spark.createDataFrame(calls, "call_id bigint, request_id bigint, attempt int, http_status int, reply string, "
                                      "error string, text_sent string").withColumn("link", F.lit("L"))
    per_call = {r.call_id: r.servqual_dimension for r in D.normalize_replies(df, dims).collect()}
    assert per_call == {1: "Reliability", 2: "Reliability", 3: "Reliability", 4: "Assurance", 5: "Responsiveness",
                        6: "Tangibles", 7: "Anlasilmayan_Cevap_no idea at all, sorr", 8: "API_Hata_Kodu_503",
                        9: "Baglanti_Hatasi_ReadTimeout", 10: "Baglanti_Hatasi_ReadTimeout", 11: "Empathy",
                        12: "Anlasilmayan_Cevap_", 13: "Empathy"}
    per_request = {r.request_id: (r.n_attempts, r.servqual_dimension) for r in D.resolve_requests(df, dims).collect()}
    assert per_request[9] == (3, "Empathy") and per_request[13] == (1, "Unclassified") and per_request[8] == (1, "API_Hata_Kodu_503")


def test_dedup_by_link_keeps_fixed_survivor(spark):
    # Made-up raw rows with repeated, trailing-slash and NULL links.
    rows = [("b", "x", "a", "2025-01-02 00:00:00"), ("a", "y", "a", "2025-01-01 00:00:00"),
            ("c", "z", "a", "bad"), ("d", None, "a/", None), (None, None, None, None), ("e", "w", None, "2025-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "title string, body string, link string, collected_at string")
    out = C.dedup_by_link(df)
    got = sorted(map(tuple, out.collect()), key=str)
    assert got == sorted([("a", "y", "a", "2025-01-01 00:00:00"), ("d", None, "a/", None),
                          ("e", "w", None, "2025-01-01 00:00:00")], key=str)
    again = sorted(map(tuple, C.dedup_by_link(out).collect()), key=str)
    assert again == got


def test_reattach_and_reconcile(spark):
    # Made-up labels and lookup rows.
    labels = spark.createDataFrame([("t1", "yuksek", "Empathy"), ("t1", "orta", "Empathy"), ("t2", "dusuk", None),
                                    ("t3", None, None), ("t1 ", "orta", None)],
                                   "clean_text string, severity string, servqual_dimension string")
    lookup_rows = spark.createDataFrame([("t1", "l2", "b2"), ("t1", "l1", "b1"), ("t2", "l3", "b3"), ("t2", None, "b9")],
                                        "clean_text string, link string, brand string")
    assert sorted(map(tuple, C.dedup_by_text(lookup_rows).collect())) == [("t1", "l1", "b1"), ("t2", "l3", "b3")]
    lookup = RA.keyed_lookup(lookup_rows)
    out = RA.reattach(labels, lookup).collect()
    assert sorted((r.clean_text, r.link, r.brand) for r in out) == [("t1", "l1", "b1"), ("t1", "l1", "b1"), ("t2", "l3", "b3")]
    stats = RA.reconcile(labels, lookup).first()
    assert tuple(stats) == (5, 3, 2, False)
    missing = {r.clean_text: r.n_rows for r in RA.unmatched_labels(labels, lookup_rows).collect()}
    assert missing == {"t3": 1, "t1 ": 1}


def test_optional_whole_tokens_and_turkish_case(spark, rules):
    rs = load_rule_set(rules, "sector")
    df = spark.createDataFrame([("netizle",), ("acme-net",), ("kargo.com",), ("petrol",)], "brand string")
    got = {r.brand: r.sector for r in S.add_sector(df, rs, whole_tokens=True).collect()}
    assert got == {"netizle": "Eglence", "acme-net": "Telekom", "kargo.com": "Kargo",
                   "petrol": "Diğer / Sektör Belirlenemedi"}
    high, low = load_rule_set(rules, "severity_high"), load_rule_set(rules, "severity_low")
    t = spark.createDataFrame([("HACİZ geldi",), ("BİLGİ ALMAK",)], "clean_text string")
    plain = [r.rule_decision for r in SV.rule_decision(t, "clean_text", high, low).collect()]
    turkish = [r.rule_decision for r in SV.rule_decision(t, "clean_text", high, low, turkish_case=True).collect()]
    assert plain == ["llm", "llm"] and turkish == ["yuksek", "dusuk"]


def test_batch_prompts_cover_every_undecided_complaint_once(spark, data_root):
    import os
    from plaintive.plans import labels as LP
    from .helpers import duckdb_over
    folder = os.path.join(data_root, "sf0.01")
    undecided = duckdb_over(folder).execute(
        f"SELECT link, clean_text FROM ({LP.SEVERITY_RULE_TRIAGE_SQL}) WHERE rule_decision = 'llm'").fetchall()
    batches = LP.severity_batch_prompts(spark, folder).collect()
    pairs = [(link, text) for b in batches for link, text in zip(b.links, b.texts)]
    assert sorted(pairs, key=str) == sorted(undecided, key=str)
    assert len({b.batch_id for b in batches}) == len(batches)
    for b in batches:
        assert 1 <= b.n_rows <= 50 and b.n_rows == len(b.links) == len(b.texts)
        assert b.prompt.endswith("".join(f"\n{i}: {t}" for i, t in enumerate(b.texts)))


def test_keyword_hits_match_a_plain_count(spark, rules, tmp_path):
    from plaintive.plans import labels as LP
    # Made-up complaint texts, with repeats, both kinds of keyword, none, and empty text.
    raw = ["mahkeme ve zarar var", "zararsız", "bilgi almak istiyorum", "mahkeme için bilgi almak",
           "hiçbiri", "", "zarar zarar", "mahkeme ve zarar var", "HACİZ", "haciz bilgi almak"]
    padded(spark, 600).write.parquet(f"{tmp_path}/keyword_rules.parquet")
    spark.createDataFrame([(t,) for t in raw], "clean_text string").write.parquet(f"{tmp_path}/labeled_complaints.parquet")
    got = {r.keyword: (r.n_complaints, r.n_exclusive) for r in LP.severity_keyword_hits(spark, str(tmp_path)).collect()}
    lowered, keywords = [t.lower() for t in raw], [r[4] for r in RULES if r[1].startswith("severity")]
    for k in keywords:
        hits = [t for t in lowered if k in t]
        assert got[k] == (len(hits), len([t for t in hits if sum(other in t for other in keywords) == 1]))
    assert got["unused3"] == (0, 0) and len(got) == len(keywords) + 600


def test_matches_include_the_empty_keyword(spark):
    from plaintive.functions.keywords import substring_matches
    rules = spark.createDataFrame([(1, "s", 2, "Any", ""), (2, "s", 1, "Ab", "ab")],
                                  "rule_id int, rule_set string, priority int, label string, keyword string")
    rs = load_rule_set(rules, "s")
    keys = spark.createDataFrame([("xaby",), ("",), ("q",)], "k string")
    got = sorted((r.k, r.label) for r in substring_matches(keys, "k", rs).collect())
    assert got == [("", "Any"), ("q", "Any"), ("xaby", "Ab"), ("xaby", "Any")]
    assert {r.k: r.lab for r in classify(keys, "k", rs, "lab").collect()} == {"xaby": "Ab", "": "Any", "q": "Any"}
