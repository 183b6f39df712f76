"""Results stay exact when one key holds a third of all rows (checked against plain Python)."""

import random
from collections import Counter

from plaintive.functions.keywords import load_rule_set
from plaintive.operators import complaints as C
from plaintive.operators import reattach as RA
from plaintive.operators import sectors as S

from .test_rules_and_labels import RULES


def _raw_rows(n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # Made-up redeliveries of one hot link, each a different day.
            rows.append((f"t{i % 7}", f"gövde {i % 11}", "https://h/kargo-hot/c-1", f"2025-0{1 + i % 6}-1{i % 10} 10:00:00"))
        elif i % 3 == 1:
            rows.append((f"t{i}", "aynı metin", f"https://h/kargo-hot/c-{i}", "2025-02-02 02:02:02"))
        else:
            rows.append((f"t{i}", f"metin {rng.randrange(50)}", f"https://h/{rng.choice(['net-a', 'x', 'Market'])}/c-{i}",
                         rng.choice(["2025-03-03 03:03:03", "bozuk", None])))
    return rows


def test_hot_link_dedup_and_sectors(spark):
    rows = _raw_rows()
    df = spark.createDataFrame(rows, "title string, body string, link string, collected_at string").repartition(17)
    got = {r.link: tuple(r) for r in C.dedup_by_link(df).collect()}

    def key(r):
        import datetime as dt
        try:
            ts = dt.datetime.strptime(r[3], "%Y-%m-%d %H:%M:%S") if r[3] else None
        except ValueError:
            ts = None
        return (ts is None, ts or dt.datetime.min, r[0] is None, r[0] or "", r[1] is None, r[1] or "", r[3] is None, r[3] or "")
    expected = {}
    for r in sorted(rows, key=key):
        expected.setdefault(r[2], r)
    assert got == expected
    rs = load_rule_set(spark.createDataFrame(RULES, "rule_id int, rule_set string, priority int, label string, keyword string"),
                       "sector")
    totals = {r.sector: (r.n_brands, r.n_complaints) for r in S.sector_totals(C.enrich(df), rs).collect()}
    brands = Counter(link.split("/")[3] for link in expected)
    assert totals["Kargo"] == (1, brands["kargo-hot"])
    assert sum(n for _, n in totals.values()) == len(expected)


def test_hot_text_reattachment(spark):
    rows = _raw_rows()
    raw = spark.createDataFrame(rows, "title string, body string, link string, collected_at string").repartition(11)
    labels = spark.createDataFrame([("aynı metin", "orta", "Empathy")] * 1000 + [("yok", "orta", None)] * 5,
                                   "clean_text string, severity string, servqual_dimension string").repartition(9)
    lookup = RA.keyed_lookup(C.clean(raw))
    out = RA.reattach(labels, lookup).collect()
    survivors = C.dedup_by_link(raw).collect()
    hot_links = sorted(r.link for r in survivors if r.body == "aynı metin")
    assert len(out) == 1000 and {r.link for r in out} == {hot_links[0]}
    assert tuple(RA.reconcile(labels, lookup).first()) == (1005, 1000, 5, False)
