"""Stored listing and detail pages: cards, bodies, new links and records.

HTML is read by Arrow-batched pandas UDFs over the standard-library parser
(:mod:`plaintive.functions.html`); everything else (first occurrences,
ledger anti-joins, latest fetches, counts) is plain Spark. Detail pages are
narrowed to the latest fetch of each needed link before any parsing, so
Python only sees the pages that matter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ..functions import html as H
from ..functions.links import absolute_link
from ..functions.text import strip_white
from ..functions.times import utc_text
from ..schemas import CONNECTION_ERROR_BODY, SENTINEL_BODIES, SITE_ROOT
from ..session import materialize, ship_package
from .complaints import first_per_key

CARD_TYPE = ArrayType(StructType([StructField("card_pos", IntegerType()), StructField("title", StringType()),
                                   StructField("href", StringType())]))
BODY_TYPE = StructType([StructField("body", StringType()), StructField("source", StringType())])


@pandas_udf(CARD_TYPE)
def _cards_udf(html: pd.Series) -> pd.Series:
    return html.map(lambda h: H.listing_cards(None if pd.isna(h) else h))


@pandas_udf(BODY_TYPE)
def _body_udf(html: pd.Series) -> pd.DataFrame:
    parsed = [H.detail_body(None if pd.isna(h) else h) for h in html]
    return pd.DataFrame(parsed, columns=["body", "source"])


def extract_cards(listing: DataFrame) -> DataFrame:
    """One row per complaint card: ``fetch_id, card_pos, page_no, title, href`` (+ ``fetched_at``)."""
    ship_package(listing.sparkSession)
    cards = listing.select("fetch_id", "page_no", "fetched_at", F.explode(_cards_udf("html")).alias("c"))
    return cards.select("fetch_id", F.col("c.card_pos").alias("card_pos"), "page_no",
                        F.col("c.title").alias("title"), F.col("c.href").alias("href"), "fetched_at")


def with_links(cards: DataFrame, site_root: str = SITE_ROOT) -> DataFrame:
    return cards.withColumn("link", absolute_link(site_root, "href"))


def materialized_cards(listing: DataFrame, site_root: str = SITE_ROOT) -> DataFrame:
    """Cards with absolute links, parsed once and stored in the shared folder.

    Jobs that use the cards in more than one branch read the stored cards
    instead of parsing every page again in Python.
    """
    return materialize(with_links(extract_cards(listing), site_root), "cards")


def extract_bodies(details: DataFrame) -> DataFrame:
    """Every detail fetch with its extracted body and the selector that found it."""
    ship_package(details.sparkSession)
    out = details.withColumn("_b", _body_udf("html"))
    return out.withColumn("body", F.col("_b.body")).withColumn("source", F.col("_b.source")).drop("_b")


def latest_details(details: DataFrame) -> DataFrame:
    """The latest fetch of each url (ties: smallest html, NULL last)."""
    return first_per_key(details.select("url", "fetched_at", "html"), ["url"],
                         [F.col("fetched_at").desc(), F.col("html").asc_nulls_last()])


def bodies_for(links: DataFrame, details: DataFrame) -> DataFrame:
    """``link, body, has_page, detail_fetched_at`` for distinct links.

    Only detail pages whose url is one of the links are considered, and only
    the latest fetch of each is parsed. A link without a stored page gets the
    connection-error sentinel.
    """
    wanted = links.select("link").distinct()
    needed = details.join(wanted.select(F.col("link").alias("url")), "url", "left_semi")
    parsed = extract_bodies(latest_details(needed)).select(
        F.col("url").alias("_url"), F.col("body").alias("_body"), F.col("fetched_at").alias("detail_fetched_at"))
    out = wanted.join(parsed, wanted["link"] == parsed["_url"], "left")
    has_page = F.col("_url").isNotNull()
    return out.select("link", F.when(has_page, F.col("_body")).otherwise(F.lit(CONNECTION_ERROR_BODY)).alias("body"),
                      has_page.alias("has_page"), "detail_fetched_at")


def has_real_text(body: Column | str) -> Column:
    """Whether a stored body is more than white space or a mark for a missing text; false for NULL."""
    body = F.col(body) if isinstance(body, str) else body
    return F.coalesce((strip_white(body) != "") & ~body.isin(*SENTINEL_BODIES), F.lit(False))


def lost_complaints(ledger: DataFrame, raw: DataFrame, details: DataFrame) -> DataFrame:
    """Known links without a stored text: ``link``, ``problem`` and the ``body`` of their latest usable detail page.

    ``problem`` is ``no_record`` if no complaint with the link was stored, else ``no_text``.
    ``body`` is NULL if no stored page has a text, so the link must be crawled again.
    """
    known = ledger.select("link", F.lit(False).alias("_stored"), F.lit(False).alias("_real")).unionByName(
        raw.select("link", F.lit(True).alias("_stored"), has_real_text("body").alias("_real")))
    lost = (known.filter(F.col("link") != "").groupBy("link").agg(F.bool_or("_stored").alias("_stored"), F.bool_or("_real").alias("_real"))
            .filter(~F.col("_real")).select("link", F.when(F.col("_stored"), "no_text").otherwise("no_record").alias("problem")))
    lost = materialize(lost, "lost-links")
    pages = extract_bodies(details.join(lost.select(F.col("link").alias("url")), "url", "left_semi").select("url", "fetched_at", "html"))
    texts = first_per_key(pages.filter(has_real_text("body")).select("url", "fetched_at", "body"), ["url"],
                          [F.col("fetched_at").desc(), F.col("body").asc()])
    return lost.join(texts.withColumnRenamed("url", "link"), "link", "left").select("link", "problem", "body")


def first_unseen(cards: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cards whose link is not in the ledger; per link the first by (fetched_at, fetch_id, card_pos)."""
    seen = ledger.select("link").distinct()
    unseen = cards.join(seen, "link", "left_anti")
    return first_per_key(unseen, ["link"], [F.col("fetched_at").asc(), F.col("fetch_id").asc(), F.col("card_pos").asc()])


def assemble(cards: DataFrame, bodies: DataFrame) -> DataFrame:
    """Full records for cards: title, detail body (or sentinel), link and UTC collection time."""
    joined = cards.join(bodies, "link", "left")
    return joined.withColumn("collected_at", utc_text(F.coalesce("detail_fetched_at", "fetched_at")))
