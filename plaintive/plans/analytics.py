"""Estimates, samples, clusters, near duplicates, learned classifiers and lexicon audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keywords import load_rule_set, substring_matches
from ..operators import complaints as C
from ..operators import estimates as E
from ..operators import learn as L
from ..operators import sectors as S
from ..operators.graph import connected_components
from ..operators.similarity import near_duplicate_clusters as clusters_of
from ..operators.similarity import near_duplicate_pairs
from ..operators.topic import with_lag
from ..schemas import CORE_DIMENSIONS, SEVERITY_LABELS
from ..sources.tables import read_table


def _labeled(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labeled_complaints")


def approx_distinct_brands_per_sector(spark: SparkSession, base: str) -> DataFrame:
    """Per sector: exact complaints and a theta-sketch estimate of distinct raw brands."""
    rules = load_rule_set(read_table(spark, base, "keyword_rules"), "sector")
    rows = S.add_sector(_labeled(spark, base).select("brand"), rules)
    return rows.groupBy("sector").agg(F.count(F.lit(1)).cast("long").alias("n_complaints"),
                                      E.distinct_estimate("brand").cast("long").alias("n_brands_est"))


def approx_top_brands(spark: SparkSession, base: str) -> DataFrame:
    """Brands with at least 1% of labelled complaints, from one frequent-items sketch."""
    return E.heavy_hitters(_labeled(spark, base), "brand", support=0.01, max_error=0.0005)


def approx_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per broker day: approximate median, 90th and 99th percentile of the arrival lag."""
    lags = with_lag(read_table(spark, base, "complaint_messages"))
    q = lags.groupBy("day").agg(F.count(F.lit(1)).cast("long").alias("n_messages"),
                                E.quantiles("lag_seconds", (0.5, 0.9, 0.99)).alias("_q"))
    return q.select("day", "n_messages", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def sample_for_review(spark: SparkSession, base: str, seed: int = 20250101) -> DataFrame:
    """A reproducible 1% Bernoulli sample of labelled complaints within each severity label."""
    return E.stratified_sample(_labeled(spark, base), "severity", SEVERITY_LABELS, 0.01, seed)


def duplicate_complaint_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Links tied together through shared complaint texts, in clusters of any chain length.

    Each text becomes a star: every link holding it gets an edge to the
    text's smallest link (never all pairs). Connected components of those
    edges are the clusters, named by their smallest link.
    """
    rows = (_labeled(spark, base).filter(F.col("link").isNotNull() & (F.col("clean_text") != ""))
            .select("link", "clean_text").distinct())
    hubs = rows.groupBy("clean_text").agg(F.min("link").alias("_hub"))
    edges = rows.join(hubs, "clean_text").select(F.col("link").alias("a"), F.col("_hub").alias("b"))
    comp = connected_components(edges)
    nodes = rows.select("link").distinct()
    labeled = nodes.join(comp, nodes["link"] == comp["node"], "left").select(
        "link", F.coalesce("component", "link").alias("cluster_id"))
    sizes = labeled.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return labeled.join(sizes, "cluster_id").select("link", "cluster_id", "cluster_size")


def near_duplicate_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of distinct complaints whose 3-word shingle sets have Jaccard similarity of at least 0.8."""
    docs = C.clean(read_table(spark, base, "raw_complaints")).filter(
        F.col("link").isNotNull() & F.col("clean_text").isNotNull())
    return near_duplicate_pairs(docs, "link", "clean_text", threshold=0.8)


def near_duplicate_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The group of nearly identical complaints that each complaint belongs to, so that copies can be counted once."""
    docs = C.cleaned_texts(read_table(spark, base, "raw_complaints")).filter(F.col("link").isNotNull() & (F.col("clean_text") != ""))
    return clusters_of(docs, "link", "clean_text")


def _held_out():
    return (F.char_length("clean_text") % 5) == 0


def _train_and_predict(labeled: DataFrame, label_col: str, labels: tuple[str, ...], out_col: str) -> DataFrame:
    rows = labeled.filter(F.col(label_col).isin(*labels)).select("clean_text", label_col)
    model = L.fit(rows.filter(~_held_out()), "clean_text", label_col)
    texts = rows.filter(_held_out()).select("clean_text").distinct()
    return L.predict(model, texts, out_col).select("clean_text", out_col)


def train_severity_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Severity learned from text on labelled rows, predicted for held-out texts."""
    return _train_and_predict(_labeled(spark, base), "severity", SEVERITY_LABELS, "predicted_severity")


def train_dimension_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Service-quality dimension learned from text on rows with a real dimension, predicted for held-out texts."""
    return _train_and_predict(_labeled(spark, base), "servqual_dimension", CORE_DIMENSIONS, "predicted_dimension")


def shadowed_sector_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Sector keywords that can never select their own sector: an earlier rule's keyword is inside them."""
    rules = read_table(spark, base, "keyword_rules")
    rs = load_rule_set(rules, "sector")
    own = rules.filter((F.col("rule_set") == "sector") & F.col("keyword").isNotNull()).select(F.col("keyword").alias("k"), F.col("priority").alias("p"), "label")
    matches = substring_matches(own.select("k").distinct(), "k", rs)
    earlier = own.join(matches.select("k", F.col("priority").alias("q"), F.col("label").alias("lq"),
                                      F.col("keyword").alias("k2")), "k").filter(F.col("q") < F.col("p"))
    best = earlier.groupBy("k", "p", "label").agg(F.min(F.struct("q", "k2", "lq")).alias("_b"))
    return best.select(F.col("k").alias("keyword"), F.col("p").cast("int").alias("priority"), "label",
                       F.col("_b.q").cast("int").alias("shadowed_by_priority"),
                       F.col("_b.lq").alias("shadowed_by_label"), F.col("_b.k2").alias("shadowed_by_keyword"))


SHADOWED_SECTOR_KEYWORDS_SQL = (
    "SELECT k.keyword, k.priority, k.label, arg_min(e.priority, (e.priority, e.keyword)) AS shadowed_by_priority, "
    "arg_min(e.label, (e.priority, e.keyword)) AS shadowed_by_label, "
    "arg_min(e.keyword, (e.priority, e.keyword)) AS shadowed_by_keyword "
    "FROM keyword_rules k JOIN keyword_rules e ON k.rule_set = 'sector' AND e.rule_set = 'sector' "
    "AND e.priority < k.priority AND strpos(k.keyword, e.keyword) > 0 GROUP BY k.keyword, k.priority, k.label")
DUPLICATE_COMPLAINT_CLUSTERS_SQL = (
    "WITH RECURSIVE r AS (SELECT DISTINCT link, clean_text FROM labeled_complaints "
    "WHERE link IS NOT NULL AND clean_text <> ''), "
    "h AS (SELECT clean_text, min(link) AS hub FROM r GROUP BY 1), "
    "e AS (SELECT r.link AS a, h.hub AS b FROM r JOIN h USING (clean_text) WHERE r.link <> h.hub "
    "UNION SELECT h.hub, r.link FROM r JOIN h USING (clean_text) WHERE r.link <> h.hub), "
    "reach(node, other) AS (SELECT DISTINCT link, link FROM r UNION "
    "SELECT reach.node, e.b FROM reach JOIN e ON e.a = reach.other), "
    "c AS (SELECT node AS link, min(other) AS cluster_id FROM reach GROUP BY 1) "
    "SELECT link, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c")
