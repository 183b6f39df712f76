"""Stored pages (cards, bodies, new links, crawl) and safe table replacement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plaintive.functions import html as H
from plaintive.operators import pages as P
from plaintive.plans import pages as PP
from plaintive.sources import sinks
from plaintive.sources.tables import read_replaceable, replace_table

# Listing page markup made up for the tests: entities, inline tags, a card without anchor,
# a look-alike class, an ad card, a repeated link and, last, an anchor without href.
LISTING = """<html><body><script>var s = "</p><article class='card-v2'>";</script>
<article class="card-v2 wide"><h3 class="complaint-title"><a href="/acme/c-1">Geç <b>teslimat</b> &amp; iade</a></h3></article>
<article class="card-v2"><h3 class="complaint-title">No anchor</h3></article>
<article class="card-v20"><h3 class="complaint-title"><a href="/x/c-9">look-alike</a></h3></article>
<article class="card-ad"><h3 class="complaint-title"><a href="/ad/c-8">ad</a></h3></article>
<article class="card-v2"><div><h3 class="big complaint-title"><span><a href="/acme/c-1">Again</a></span></h3></div></article>
<article class="card-v2"><h3 class="complaint-title"><a>no href</a></h3></article>
<article class="card-v2"><h3 class="complaint-title"><a href="/later/c-3">after</a></h3></article>
</body></html>"""


def test_listing_cards():
    cards = H.listing_cards(LISTING)
    assert cards == [{"card_pos": 0, "title": "Geçteslimat& iade", "href": "/acme/c-1"},
                     {"card_pos": 2, "title": "Again", "href": "/acme/c-1"}]
    assert H.listing_cards(None) == [] and H.listing_cards("<html></html>") == []


def test_detail_bodies():
    # Made-up detail page markup.
    assert H.detail_body('<div class="complaint-detail-description"><p>A</p><p>B &amp; C</p></div>') == ("A B & C", "div_class")
    assert H.detail_body('<section class="complaint-detail-description">S</section>'
                         '<div itemprop="description">D</div>') == ("D", "div_itemprop")
    assert H.detail_body('<section class="x complaint-detail-description"> S  <i>t</i></section>') == ("S t", "section_class")
    assert H.detail_body("<p>404</p>") == ("Metin bulunamadı", "none")
    assert H.detail_body(None) == ("Metin bulunamadı", "null_html")
    assert H.detail_body('<div class="complaint-detail-description"><p>A<br>B</p><script>x</script>') == ("A B", "div_class")


@pytest.fixture()
def crawl_tables(spark):
    # Made-up listing and detail pages and ledger for the tests.
    t0 = dt.datetime(2025, 1, 1, 10, 0, 0)
    listing = spark.createDataFrame(
        [(1, 1, 1, t0, LISTING), (2, 1, 2, t0 + dt.timedelta(hours=1),
                                  '<article class="card-v2"><h3 class="complaint-title"><a href="/new/c-5">Yeni</a></h3></article>'),
         (3, 1, 3, t0, "<html>bos</html>")],
        "fetch_id bigint, crawl_cycle int, page_no int, fetched_at timestamp, html string")
    details = spark.createDataFrame(
        [("https://www.sikayetler.example/acme/c-1", t0, 200, '<div class="complaint-detail-description">eski</div>'),
         ("https://www.sikayetler.example/acme/c-1", t0 + dt.timedelta(days=1), 200,
          '<div itemprop="description">yeni</div>'),
         ("https://www.sikayetler.example/other/c-7", t0, 404, None)],
        "url string, fetched_at timestamp, http_status int, html string")
    ledger = spark.createDataFrame([("https://www.sikayetler.example/new/c-5",), ("",)], "link string")
    return listing, details, ledger


def test_unseen_bodies_and_counts(spark, crawl_tables):
    listing, details, ledger = crawl_tables
    cards = P.with_links(P.extract_cards(listing))
    winners = P.first_unseen(cards, ledger)
    assert sorted((r.link, r.fetch_id, r.card_pos) for r in winners.collect()) == [
        ("https://www.sikayetler.example/acme/c-1", 1, 0)]
    bodies = {r.link: (r.body, r.has_page) for r in P.bodies_for(cards, details).collect()}
    assert bodies == {"https://www.sikayetler.example/acme/c-1": ("yeni", True),
                      "https://www.sikayetler.example/new/c-5": ("Bağlantı Hatası", False)}
    per_page = {r.fetch_id: (r.n_cards, r.n_new) for r in PP.new_per_page(listing, cards, winners.select(
        "fetch_id", "card_pos", F.lit(1).alias("_new"))).collect()}
    assert per_page == {1: (2, 1), 2: (1, 0), 3: (0, 0)}
    records = P.assemble(cards, P.bodies_for(cards, details)).collect()
    first = [r for r in records if r.fetch_id == 1 and r.card_pos == 0][0]
    assert first.collected_at == "2025-01-02 10:00:00" and first.body == "yeni"


def test_crawl_twice_finds_nothing_new(spark, crawl_tables, tmp_path):
    listing, details, ledger = crawl_tables
    ledger_path = str(tmp_path / "ledger")
    ledger.write.parquet(ledger_path)
    topic = sinks.TopicSink(folder=str(tmp_path / "topic"))
    first = PP.crawl(spark, listing, details, ledger_path, str(tmp_path / "archive"), topic, str(tmp_path / "report")).collect()
    assert [r.link for r in first] == ["https://www.sikayetler.example/acme/c-1"]
    second = PP.crawl(spark, listing, details, ledger_path, str(tmp_path / "archive"), topic, str(tmp_path / "report")).collect()
    assert second == []
    lines = sinks.read_archive(spark, str(tmp_path / "archive")).collect()
    assert len(lines) == 1 and lines[0].value.startswith('{"baslik":"Geçteslimat& iade","metin":"yeni"')
    assert spark.read.parquet(str(tmp_path / "topic")).count() == 1
    assert spark.read.parquet(ledger_path).count() == 3
    report = spark.read.parquet(str(tmp_path / "report"))
    assert sorted((r.fetch_id, r.n_cards, r.n_new) for r in report.collect()) == [
        (1, 2, 0), (1, 2, 1), (2, 1, 0), (2, 1, 0), (3, 0, 0), (3, 0, 0)]


def test_replace_table_keeps_old_rows_when_the_write_fails(spark, tmp_path):
    path = str(tmp_path / "labeled")
    spark.createDataFrame([("a",), ("a",), ("b",)], "x string").write.parquet(path)
    current = spark.read.parquet(path)
    failing = current.select(F.when(F.col("x") == "b", F.raise_error(F.lit("boom"))).otherwise(F.col("x")).alias("x"))
    with pytest.raises(Exception):
        replace_table(spark, failing, path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == ["a", "a", "b"]
    backup = replace_table(spark, spark.read.parquet(path).distinct(), path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == ["a", "b"]
    assert sorted(r.x for r in spark.read.parquet(backup).collect()) == ["a", "a", "b"]


def test_table_stays_readable_when_a_replacement_stops_between_its_renames(spark, tmp_path):
    path = tmp_path / "labeled"
    spark.createDataFrame([("old",)], "x string").write.parquet(str(path))
    path.rename(tmp_path / "labeled.previous-1")  # where a stopped job leaves it
    left = read_replaceable(spark, str(path))
    assert [r.x for r in left.collect()] == ["old"]
    replace_table(spark, left.select(F.upper("x").alias("x")), str(path))
    assert [r.x for r in read_replaceable(spark, str(path)).collect()] == ["OLD"]


def test_text_nodes_follow_the_document():
    # Made-up markup with entities, a comment and empty elements.
    html = ('<article class="card-v2"><h3 class="complaint-title"><a href="/a/1">x &lt; y <!-- not text -->'
            'z<i></i> w</a></h3></article>')
    assert H.listing_cards(html) == [{"card_pos": 0, "title": "x < yzw", "href": "/a/1"}]
    assert H.detail_body('<div class="complaint-detail-description">a < b<br/>c</div>') == ("a < b c", "div_class")


def _regex_cards(html):
    """Independent extraction for pages whose articles do not nest (plain regexes)."""
    import html as htmllib
    import re
    out = []
    body = re.sub(r"<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->", "", html, flags=re.S | re.I)
    articles = re.findall(r"<article\b([^>]*)>(.*?)</article>", body, flags=re.S | re.I)
    pos = -1
    for attrs, inner in articles:
        cls = re.search(r'class\s*=\s*"([^"]*)"', attrs)
        if not cls or "card-v2" not in cls.group(1).split():
            continue
        pos += 1
        h3 = re.search(r'<h3\b[^>]*class\s*=\s*"([^"]*)"[^>]*>(.*?)</h3>', inner, flags=re.S | re.I)
        if not h3 or "complaint-title" not in h3.group(1).split():
            continue
        a = re.search(r"<a\b([^>]*)>(.*?)</a>", h3.group(2), flags=re.S | re.I)
        if not a:
            continue
        href = re.search(r'href\s*=\s*"([^"]*)"', a.group(1))
        if not href:
            break
        texts = [htmllib.unescape(t).strip() for t in re.split(r"<[^>]+>", a.group(2))]
        out.append((pos, "".join(t for t in texts if t), htmllib.unescape(href.group(1))))
    return out


def test_listing_cards_match_an_independent_extraction(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/listing_pages.parquet").select("fetch_id", "html").collect()
    expected = sorted((p.fetch_id, *c) for p in pages for c in _regex_cards(p.html))
    got = sorted((r.fetch_id, r.card_pos, r.title, r.href)
                 for r in P.extract_cards(spark.read.parquet(f"{data_root}/sf0.01/listing_pages.parquet")).collect())
    assert got == expected and len(got) > 0


def _regex_body(html):
    """Independent body extraction for pages without nested elements of the same tag (plain regexes)."""
    return _regex_body_and_source(html)[0]


def _regex_body_and_source(html):
    import html as htmllib
    import re
    if html is None:
        return "Metin bulunamadı", "null_html"
    body = re.sub(r"<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->", "", html, flags=re.S | re.I)
    tests = (("div_class", "div", lambda a: "complaint-detail-description" in (re.search(r'class\s*=\s*"([^"]*)"', a) or [None, ""])[1].split()),
             ("div_itemprop", "div", lambda a: (re.search(r'itemprop\s*=\s*"([^"]*)"', a) or [None, ""])[1] == "description"),
             ("section_class", "section", lambda a: "complaint-detail-description" in (re.search(r'class\s*=\s*"([^"]*)"', a) or [None, ""])[1].split()))
    for source, tag, ok in tests:
        for attrs, inner in re.findall(rf"<{tag}\b([^>]*)>(.*?)</{tag}>", body, flags=re.S | re.I):
            if ok(attrs):
                texts = [htmllib.unescape(t).strip() for t in re.split(r"<[^>]+>", inner)]
                return " ".join(t for t in texts if t), source
    return "Metin bulunamadı", "none"


def test_detail_bodies_match_an_independent_extraction(spark, data_root):
    details = spark.read.parquet(f"{data_root}/sf0.01/detail_pages.parquet")
    expected = sorted((r.url, str(r.fetched_at), _regex_body(r.html)) for r in details.collect())
    got = sorted((r.url, str(r.fetched_at), r.body) for r in P.extract_bodies(details).collect())
    assert got == expected
