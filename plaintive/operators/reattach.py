"""Re-attaching text-keyed labels to complaints, and audits of that join.

Labels that come back keyed only by complaint text are joined to a lookup
holding exactly one link and brand per text, so the join can never fan out.
Identical texts therefore all receive the same link; the audits here show
where that happens and which labels find no complaint at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .complaints import first_per_key



def text_key(text) -> Column:
    """A 32-byte SHA-256 digest of a text, used as its join key.

    Joining on the digest lets the lookup side ship 32 bytes instead of a
    whole complaint text; two different texts sharing a digest is not a
    practical concern.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(text, 256))


def keyed_lookup(cleaned: DataFrame) -> DataFrame:
    """``(_tkey, link, brand)``: one row per distinct non-NULL text, the smallest link winning (NULL last)."""
    rows = cleaned.filter(F.col("clean_text").isNotNull()).select(text_key("clean_text").alias("_tkey"), "link", "brand")
    return first_per_key(rows, ["_tkey"], [F.col("link").asc_nulls_last(), F.col("brand").asc_nulls_last()])


def reattach(labels: DataFrame, lookup: DataFrame, text_col: str = "clean_text") -> DataFrame:
    """Inner equi-join of labels with a :func:`keyed_lookup` on the exact text.

    Existing ``link`` and ``brand`` columns of ``labels`` are dropped first,
    so re-running the join never yields duplicate columns. The lookup is
    unique by text, so the join cannot fan out; hot texts on the label side
    are split by adaptive skew-join handling.
    """
    base = labels.drop(*[c for c in ("link", "brand") if c in labels.columns])
    keyed = base.withColumn("_tkey", text_key(text_col))
    joined = keyed.join(lookup.select("_tkey", "link", "brand"), "_tkey", "inner")
    return joined.select("brand", "servqual_dimension", "severity", "link", F.col(text_col).alias("clean_text"))


def reconcile(labels: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row: rows before, rows after the re-attachment, rows lost, and whether none were lost.

    A left join of the label texts' digests with the lookup's, and one
    aggregate counting both numbers in a single pass.
    """
    hits = lookup.select("_tkey").withColumn("_hit", F.lit(1))
    marked = labels.select(text_key("clean_text").alias("_tkey")).join(hits, "_tkey", "left")
    counts = marked.agg(F.count(F.lit(1)).alias("rows_before"), F.count("_hit").alias("rows_after"))
    return counts.select(
        F.col("rows_before").cast("long"), F.col("rows_after").cast("long"),
        (F.col("rows_before") - F.col("rows_after")).cast("long").alias("rows_lost"),
        (F.col("rows_before") == F.col("rows_after")).alias("lossless"))


def unmatched_labels(labels: DataFrame, cleaned_texts: DataFrame) -> DataFrame:
    """Label texts with no equal cleaned complaint text, with their row counts."""
    known = cleaned_texts.select(text_key("clean_text").alias("_tkey")).distinct()
    missing = labels.select("clean_text", text_key("clean_text").alias("_tkey")).join(known, "_tkey", "left_anti")
    return missing.groupBy("clean_text").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def identical_text_groups(cleaned_texts: DataFrame) -> DataFrame:
    """Cleaned texts held by two or more complaints, the kept link being the smallest."""
    return (cleaned_texts.groupBy("clean_text").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.countDistinct("brand").alias("n_brands"),
        F.min_by("link", F.struct(F.col("link").isNull(), F.col("link"))).alias("kept_link"))
        .filter(F.col("n_links") >= 2)
        .select("clean_text", F.col("n_links").cast("long"), F.col("n_brands").cast("long"), "kept_link"))


def conflicting_labels(labels: DataFrame) -> DataFrame:
    """Texts whose rows carry two or more distinct (severity, dimension) pairs, NULL a value."""
    # A struct is never NULL, so pairs with NULL members still count as values.
    pairs = F.struct("severity", "servqual_dimension")
    g = labels.groupBy("clean_text").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(pairs).alias("n_label_pairs"),
        F.sort_array(F.collect_set("severity")).alias("severities"),
        F.sort_array(F.collect_set("servqual_dimension")).alias("dimensions"))
    return g.filter(F.col("n_label_pairs") >= 2).select(
        "clean_text", F.col("n_rows").cast("long"), F.col("n_label_pairs").cast("long"), "severities", "dimensions")


def link_fanout(labeled: DataFrame) -> DataFrame:
    """Links carrying two or more labelled rows."""
    g = labeled.filter(F.col("link").isNotNull()).groupBy("link").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("clean_text").alias("n_texts"),
        F.countDistinct("severity").alias("n_severities"),
        F.countDistinct("servqual_dimension").alias("n_dimensions"))
    return g.filter(F.col("n_rows") >= 2).select(
        "link", *[F.col(c).cast("long") for c in ("n_rows", "n_texts", "n_severities", "n_dimensions")])
