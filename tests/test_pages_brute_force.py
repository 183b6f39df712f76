"""Page queries on the stored tables against a plain-Python version built on independent extraction."""

import datetime as dt
import os

import pytest

from plaintive.plans import pages as PP
from plaintive.plans import streams as ST
from plaintive.plans import topic as TP

from .helpers import duckdb_over
from .test_pages_and_storage import _regex_body, _regex_body_and_source, _regex_cards

ROOT = "https://www.sikayetler.example"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    listing = spark.read.parquet(f"{folder}/listing_pages.parquet").collect()
    details = spark.read.parquet(f"{folder}/detail_pages.parquet").collect()
    seen = {r.link for r in spark.read.parquet(f"{folder}/seen_links.parquet").collect()}
    cards = [(p.fetched_at, p.fetch_id, pos, title, ROOT + href, p) for p in listing for pos, title, href in _regex_cards(p.html)]
    latest = {}
    # Latest fetch per url; ties: smallest html, NULL last.
    for d in sorted(details, key=lambda d: (-d.fetched_at.timestamp(), d.html is None, d.html or "")):
        latest.setdefault(d.url, d)
    return listing, details, seen, cards, latest


def _winners(cards, seen):
    out = {}
    for c in sorted(cards, key=lambda c: (c[0], c[1], c[2])):
        if c[4] not in seen and c[4] not in out:
            out[c[4]] = c
    return out


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") if ts.tzinfo else ts.strftime("%Y-%m-%d %H:%M:%S")


def test_unseen_links_and_new_per_page(spark, folder, tables):
    listing, _, seen, cards, _ = tables
    winners = _winners(cards, seen)
    got = {r.link: (r.fetch_id, r.card_pos, r.title) for r in PP.unseen_listing_links(spark, folder).collect()}
    assert got == {link: (c[1], c[2], c[3]) for link, c in winners.items()}
    per_page = {r.fetch_id: (r.page_no, r.n_cards, r.n_new) for r in PP.new_complaints_per_page(spark, folder).collect()}
    expected = {p.fetch_id: (p.page_no, sum(1 for c in cards if c[1] == p.fetch_id),
                             sum(1 for c in winners.values() if c[1] == p.fetch_id)) for p in listing}
    assert per_page == expected
    ledger = {r.link for r in PP.extend_seen_links(spark, folder).collect()}
    assert ledger == seen | set(winners)


def test_crawl_yield_and_detail_outcomes(spark, folder, tables):
    listing, details, _, cards, _ = tables
    got = {r.crawl_cycle: tuple(r)[1:] for r in PP.page_crawl_yield(spark, folder).collect()}
    expected = {}
    for cycle in {p.crawl_cycle for p in listing}:
        fetches = [p for p in listing if p.crawl_cycle == cycle]
        cyc_cards = [c for c in cards if c[5].crawl_cycle == cycle]
        n_links = len({c[4] for c in cyc_cards})
        expected[cycle] = (len(fetches), sum(1 for p in fetches if not any(c[1] == p.fetch_id for c in cards)),
                           len(cyc_cards), n_links, len(cyc_cards) - n_links)
    assert got == expected
    outcomes = {(r.http_status, r.source): (r.n_fetches, r.n_urls) for r in PP.detail_fetch_outcomes(spark, folder).collect()}
    groups = {}
    for d in details:
        groups.setdefault((d.http_status, _regex_body_and_source(d.html)[1]), []).append(d.url)
    assert outcomes == {k: (len(v), len(set(v))) for k, v in groups.items()}


def test_bodies_records_and_crawl(spark, folder, tables):
    _, _, seen, cards, latest = tables
    bodies = {r.link: (r.body, r.has_page) for r in PP.attach_detail_bodies(spark, folder).collect()}
    expected = {c[4]: ((_regex_body(latest[c[4]].html), True) if c[4] in latest else ("Bağlantı Hatası", False))
                for c in cards}
    assert bodies == expected
    records = {(r.fetch_id, r.card_pos): (r.title, r.body, r.link, r.collected_at)
               for r in PP.assemble_complaint_records(spark, folder).collect()}
    exp_records = {(c[1], c[2]): (c[3], expected[c[4]][0], c[4],
                                  _utc(latest[c[4]].fetched_at if c[4] in latest else c[0])) for c in cards}
    assert records == exp_records
    crawled = {r.link: tuple(r) for r in PP.crawl_stored_pages(spark, folder).collect()}
    winners = _winners(cards, seen)
    assert crawled == {link: (c[3], expected[link][0], link, exp_records[(c[1], c[2])][3]) for link, c in winners.items()}


def test_link_dedup_streams_emit_the_right_link_sets(spark, folder):
    con = duckdb_over(folder)
    decoded = f"({TP.DECODE_TOPIC_RECORDS_SQL})"
    links = {r[0] for r in con.execute(f"SELECT DISTINCT link FROM {decoded} WHERE link IS NOT NULL").fetchall()}
    seen = {r[0] for r in con.execute("SELECT link FROM seen_links").fetchall()}
    got = [r.link for r in ST.stream_dedup_links(spark, folder).collect()]
    assert sorted(got) == sorted(links)
    new = [r.link for r in ST.stream_new_links_vs_ledger(spark, folder).collect()]
    assert sorted(new) == sorted(links - seen)
