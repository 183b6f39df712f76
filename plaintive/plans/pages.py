"""Queries over stored listing and detail pages, and the stored-page crawl job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pages as P
from ..schemas import RECORD_COLUMNS
from ..session import materialize, run_folder
from ..sources import sinks
from ..sources.tables import read_replaceable, read_table, replace_table


def _cards(spark: SparkSession, base: str) -> DataFrame:
    return P.with_links(P.extract_cards(read_table(spark, base, "listing_pages")))


def _cards_once(spark: SparkSession, base: str) -> DataFrame:
    return P.materialized_cards(read_table(spark, base, "listing_pages"))


def extract_listing_cards(spark: SparkSession, base: str) -> DataFrame:
    """One row per complaint card of the stored listing pages."""
    return P.extract_cards(read_table(spark, base, "listing_pages")).select(
        "fetch_id", "card_pos", "page_no", "title", "href")


def extract_detail_bodies(spark: SparkSession, base: str) -> DataFrame:
    """The complaint body of every stored detail fetch, or the not-found sentinel."""
    return P.extract_bodies(read_table(spark, base, "detail_pages")).select("url", "fetched_at", "body")


def unseen_listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Listing cards whose link was not collected before, first occurrence winning."""
    first = P.first_unseen(_cards(spark, base), read_table(spark, base, "seen_links"))
    return first.select("link", "fetch_id", "card_pos", "title")


def attach_detail_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct card link with the body of its latest stored detail page, or a sentinel."""
    return P.bodies_for(_cards(spark, base), read_table(spark, base, "detail_pages")).select("link", "body", "has_page")


def assemble_complaint_records(spark: SparkSession, base: str) -> DataFrame:
    """Full complaint records for every card (repeats across pages kept)."""
    cards = _cards_once(spark, base)
    bodies = P.bodies_for(cards, read_table(spark, base, "detail_pages"))
    return P.assemble(cards, bodies).select("fetch_id", "card_pos", "title", "body", "link", "collected_at")


def _new_flags(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    cards = _cards_once(spark, base)
    winners = P.first_unseen(cards, read_table(spark, base, "seen_links")).select(
        "fetch_id", "card_pos", F.lit(1).alias("_new"))
    return cards, winners


def new_per_page(listing: DataFrame, cards: DataFrame, winners: DataFrame) -> DataFrame:
    """Per listing fetch: its cards and how many of them are new winners (0 when none)."""
    flagged = cards.join(winners, ["fetch_id", "card_pos"], "left")
    per_fetch = flagged.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_cards"), F.count("_new").alias("_new"))
    out = listing.select("fetch_id", "page_no").join(per_fetch, "fetch_id", "left")
    return out.select("fetch_id", "page_no", F.coalesce("_cards", F.lit(0)).cast("long").alias("n_cards"),
                      F.coalesce("_new", F.lit(0)).cast("long").alias("n_new"))


def new_complaints_per_page(spark: SparkSession, base: str) -> DataFrame:
    """New complaints found on each stored listing page."""
    cards, winners = _new_flags(spark, base)
    return new_per_page(read_table(spark, base, "listing_pages"), cards, winners)


def extended_ledger(ledger: DataFrame, new_links: DataFrame) -> DataFrame:
    return ledger.select("link").unionByName(new_links.select("link")).distinct()


def extend_seen_links(spark: SparkSession, base: str) -> DataFrame:
    """The seen-link ledger after adding this run's new links, persisted for the next run."""
    ledger = read_table(spark, base, "seen_links")
    new_links = P.first_unseen(_cards(spark, base), ledger)
    path = run_folder(spark, "seen_links")
    extended_ledger(ledger, new_links).write.parquet(path)
    return spark.read.parquet(path)


def page_crawl_yield(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl cycle: fetches, empty pages, cards, distinct links and repeated cards."""
    listing = read_table(spark, base, "listing_pages")
    cards = P.materialized_cards(listing.select("fetch_id", "page_no", "fetched_at", "html"))
    per_fetch = cards.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_cards"))
    fetches = listing.select("fetch_id", "crawl_cycle").join(per_fetch, "fetch_id", "left")
    f = fetches.groupBy("crawl_cycle").agg(
        F.count(F.lit(1)).cast("long").alias("n_fetches"),
        F.sum(F.when(F.col("_cards").isNull(), 1).otherwise(0)).cast("long").alias("n_empty"),
        F.coalesce(F.sum("_cards"), F.lit(0)).cast("long").alias("n_cards"))
    links = (cards.join(listing.select("fetch_id", "crawl_cycle"), "fetch_id")
             .groupBy("crawl_cycle").agg(F.countDistinct("link").cast("long").alias("n_links")))
    out = f.join(links, "crawl_cycle", "left").withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long"))
    return out.select("crawl_cycle", "n_fetches", "n_empty", "n_cards", "n_links",
                      (F.col("n_cards") - F.col("n_links")).cast("long").alias("n_repeats"))


def detail_fetch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Stored detail fetches by HTTP status and by which body selector found the text."""
    bodies = P.extract_bodies(read_table(spark, base, "detail_pages"))
    return bodies.groupBy("http_status", "source").agg(
        F.count(F.lit(1)).cast("long").alias("n_fetches"), F.countDistinct("url").cast("long").alias("n_urls"))


def recover_lost(spark: SparkSession, ledger_path: str, raw: DataFrame, details: DataFrame, recovered_path: str) -> DataFrame:
    """Store the texts of lost complaints found in detail pages, and free the other lost links to be crawled again.

    Recovered complaints are written to ``recovered_path`` first. The ledger at ``ledger_path`` is then replaced
    by its distinct links without those that still lack a text. Returns every lost link.
    """
    ledger = read_replaceable(spark, ledger_path)
    lost = materialize(P.lost_complaints(ledger, raw, details), "lost-complaints")
    lost.filter(F.col("body").isNotNull()).select("link", "body").write.parquet(recovered_path)
    again = lost.filter(F.col("body").isNull()).select("link")
    replace_table(spark, ledger.select("link").distinct().join(again, "link", "left_anti"), ledger_path)
    return lost


def recover_lost_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Complaints marked as collected whose text was never stored, with the text where a stored page has it."""
    root = run_folder(spark, "recovery")
    read_table(spark, base, "seen_links").select("link").write.parquet(f"{root}/seen_links")
    return recover_lost(spark, f"{root}/seen_links", read_table(spark, base, "raw_complaints"),
                        read_table(spark, base, "detail_pages"), f"{root}/recovered")


def crawl(spark: SparkSession, listing: DataFrame, details: DataFrame, ledger_path: str,
          archive_path: str, topic: sinks.TopicSink, report_path: str) -> DataFrame:
    """Turn stored pages into new complaint records, publish, archive and extend the ledger.

    A card is new when its link is not in the ledger and did not occur on an
    earlier card (pages by fetch time, then fetch id; cards in page order).
    The new records are written once to a run folder and every output is fed
    from that copy: one message per record on the topic, one line per record
    appended to the JSON Lines archive, and the new links appended to the
    ledger, so a rerun over the same pages finds nothing new. The number of new
    complaints on each listing page is appended to ``report_path``. Returns the new records.
    """
    ledger = spark.read.parquet(ledger_path)
    cards = P.materialized_cards(listing)
    winners = P.first_unseen(cards, ledger)
    bodies = P.bodies_for(winners, details)
    records = P.assemble(winners, bodies).select(*RECORD_COLUMNS, "fetch_id", "card_pos")
    staged = run_folder(spark, "crawl-records")
    records.write.parquet(staged)
    new = spark.read.parquet(staged)
    sinks.publish(new.select(*RECORD_COLUMNS), topic)
    sinks.archive_jsonl(new.select(*RECORD_COLUMNS), archive_path)
    new.select("link").write.mode("append").parquet(ledger_path)
    report = new_per_page(listing, cards, new.select("fetch_id", "card_pos", F.lit(1).alias("_new")))
    report.write.mode("append").parquet(report_path)
    return new.select(*RECORD_COLUMNS)


def crawl_stored_pages(spark: SparkSession, base: str) -> DataFrame:
    """Run the stored-page crawl over a copy of the ledger; return the new records."""
    root = run_folder(spark, "crawl")
    ledger_path = f"{root}/seen_links"
    read_table(spark, base, "seen_links").select("link").write.parquet(ledger_path)
    topic = sinks.TopicSink(folder=f"{root}/topic")
    return crawl(spark, read_table(spark, base, "listing_pages"), read_table(spark, base, "detail_pages"),
                 ledger_path, f"{root}/archive", topic, f"{root}/new-per-page")
