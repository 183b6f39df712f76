"""Labelling queries: severity triage and model replies, dimension replies, re-attachment audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keywords import RuleSet, load_rule_set, matching_rules
from ..functions.text import fold_case, strip_white
from ..operators import complaints as C
from ..operators import dimension as D
from ..operators import reattach as RA
from ..operators import severity as SV
from ..operators.terms import marking_terms
from ..schemas import CORE_DIMENSIONS, LABELED_COLUMNS, RULE_UNDECIDED, SEVERITY_LABELS
from ..session import run_folder
from ..sources.tables import read_table
from . import jobs
from ._sql import cleaned_raw, ulower


def _rules(spark: SparkSession, base: str, rule_set: str) -> RuleSet:
    return load_rule_set(read_table(spark, base, "keyword_rules"), rule_set)


def _triage(spark: SparkSession, base: str) -> DataFrame:
    cleaned = C.cleaned_texts(read_table(spark, base, "raw_complaints")).select("link", "clean_text")
    return SV.rule_decision(cleaned, "clean_text", _rules(spark, base, "severity_high"),
                            _rules(spark, base, "severity_low"))


def severity_rule_triage(spark: SparkSession, base: str) -> DataFrame:
    """Keyword severity decision for every cleaned complaint; undecided ones are marked ``llm``."""
    return _triage(spark, base).select("link", "clean_text", "rule_decision")


def severity_batch_prompts(spark: SparkSession, base: str) -> DataFrame:
    """Numbered batches of at most 50 undecided complaints, one model request each."""
    undecided = _triage(spark, base).filter(F.col("rule_decision") == RULE_UNDECIDED)
    return SV.batch_prompts(undecided)


def unpack_severity_replies(spark: SparkSession, base: str) -> DataFrame:
    """One severity label per complaint from the recorded batch replies."""
    return SV.unpack_replies(read_table(spark, base, "severity_replies"))


def normalize_dimension_replies(spark: SparkSession, base: str) -> DataFrame:
    """Each recorded dimension call mapped to a dimension or a failure value."""
    return D.normalize_replies(read_table(spark, base, "dimension_replies"), _rules(spark, base, "dimension"))


def resolve_dimension_requests(spark: SparkSession, base: str) -> DataFrame:
    """Final dimension label per request from its attempts."""
    return D.resolve_requests(read_table(spark, base, "dimension_replies"), _rules(spark, base, "dimension"))


def severity_keyword_hits(spark: SparkSession, base: str) -> DataFrame:
    """Labelled complaints each severity keyword matches, and how many it alone decides."""
    rules = read_table(spark, base, "keyword_rules")
    entries = [e for name in ("severity_high", "severity_low") for e in load_rule_set(rules, name).entries]
    texts = read_table(spark, base, "labeled_complaints").select(fold_case("clean_text").alias("_t"))
    found = F.array_distinct(F.transform(matching_rules(F.col("_t"), RuleSet("severity", tuple(entries))), lambda r: r["keyword"]))
    hits = texts.select(found.alias("_k")).select(F.explode("_k").alias("keyword"), (F.size("_k") == 1).alias("_alone"))
    counts = hits.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_complaints"), F.count_if("_alone").alias("n_exclusive"))
    wanted = rules.filter(F.col("rule_set").isin("severity_high", "severity_low")).select("rule_set", "keyword")
    out = wanted.join(counts, "keyword", "left")
    return out.select("rule_set", "keyword", F.coalesce("n_complaints", F.lit(0)).cast("long").alias("n_complaints"),
                      F.coalesce("n_exclusive", F.lit(0)).cast("long").alias("n_exclusive"))


def rule_model_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Keyword-rule decision against the stored severity label of each labelled complaint."""
    labeled = read_table(spark, base, "labeled_complaints").select("clean_text", "severity")
    decided = SV.rule_decision(labeled, "clean_text", _rules(spark, base, "severity_high"),
                               _rules(spark, base, "severity_low"))
    return decided.groupBy("rule_decision", "severity").agg(F.count(F.lit(1)).cast("long").alias("n_complaints"))


def label_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct complaint text that still lacks a usable severity or dimension label.

    A labelling run over these texts asks once per text and repeats failed calls only.
    """
    texts = (C.cleaned_texts(read_table(spark, base, "raw_complaints")).filter(strip_white("clean_text") != "")
             .groupBy("clean_text").agg(F.count(F.lit(1)).alias("n_complaints")))
    decided = SV.rule_decision(texts, "clean_text", _rules(spark, base, "severity_high"), _rules(spark, base, "severity_low"))
    known = lambda column, labels: F.coalesce(F.bool_or(F.col(column).isin(*labels)), F.lit(False))
    labelled = read_table(spark, base, "text_labels").groupBy("clean_text").agg(
        known("severity", SEVERITY_LABELS).alias("_severity"), known("servqual_dimension", CORE_DIMENSIONS).alias("_dimension"))
    missing = lambda column: ~F.coalesce(column, F.lit(False))
    return decided.join(labelled, "clean_text", "left").select(
        "clean_text", "n_complaints",
        ((F.col("rule_decision") == RULE_UNDECIDED) & missing(F.col("_severity"))).alias("needs_severity"),
        missing(F.col("_dimension")).alias("needs_dimension")).filter("needs_severity or needs_dimension")


def suggest_severity_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The 50 terms that best mark high and low severity where the keyword rules decide nothing."""
    labeled = read_table(spark, base, "labeled_complaints").filter(F.col("severity").isin(*SEVERITY_LABELS)).select("severity", "clean_text")
    decided = SV.rule_decision(labeled, "clean_text", _rules(spark, base, "severity_high"), _rules(spark, base, "severity_low"))
    return marking_terms(decided.filter(F.col("rule_decision") == RULE_UNDECIDED), "severity", "clean_text",
                         (SEVERITY_LABELS[0], SEVERITY_LABELS[2]))


def _lookup(spark: SparkSession, base: str) -> DataFrame:
    return C.dedup_by_text(C.clean(read_table(spark, base, "raw_complaints")))


def dedup_lookup_by_text(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one link and brand per cleaned complaint text."""
    return _lookup(spark, base)


def reattach_labels_to_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Recover link and brand for text-keyed labels, replace a copy of the labelled table, return it."""
    path = run_folder(spark, "labeled")
    read_table(spark, base, "labeled_complaints").select(*LABELED_COLUMNS).write.parquet(path)
    jobs.reattach_and_replace(spark, read_table(spark, base, "text_labels"),
                              read_table(spark, base, "raw_complaints"), path)
    return spark.read.parquet(path)


def reconcile_reattach(spark: SparkSession, base: str) -> DataFrame:
    """Whether re-attaching labels by text lost rows."""
    lookup = RA.keyed_lookup(C.clean(read_table(spark, base, "raw_complaints")))
    return RA.reconcile(read_table(spark, base, "text_labels"), lookup)


def identical_text_groups(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned texts shared by several complaints."""
    return RA.identical_text_groups(C.cleaned_texts(read_table(spark, base, "raw_complaints")))


def unmatched_text_labels(spark: SparkSession, base: str) -> DataFrame:
    """Label texts that match no cleaned complaint."""
    return RA.unmatched_labels(read_table(spark, base, "text_labels"),
                               C.cleaned_texts(read_table(spark, base, "raw_complaints")))


def conflicting_text_labels(spark: SparkSession, base: str) -> DataFrame:
    """Texts with different label pairs in different rows."""
    return RA.conflicting_labels(read_table(spark, base, "text_labels"))


def compact_labeled_table(spark: SparkSession, base: str) -> DataFrame:
    """Copy the labelled table to a work folder, compact it in place and return its contents."""
    path = run_folder(spark, "labeled")
    read_table(spark, base, "labeled_complaints").select(*LABELED_COLUMNS).write.parquet(path)
    jobs.compact_in_place(spark, path)
    return spark.read.parquet(path)


def link_fanout_audit(spark: SparkSession, base: str) -> DataFrame:
    """Links carrying several labelled rows."""
    return RA.link_fanout(read_table(spark, base, "labeled_complaints"))


_HIGH = "EXISTS (SELECT 1 FROM keyword_rules r WHERE r.rule_set = 'severity_high' AND strpos({t}, r.keyword) > 0)"
_LOW = "EXISTS (SELECT 1 FROM keyword_rules r WHERE r.rule_set = 'severity_low' AND strpos({t}, r.keyword) > 0)"


def _decision(t: str) -> str:
    h, lo = _HIGH.format(t=ulower(t)), _LOW.format(t=ulower(t))
    return f"CASE WHEN {h} AND NOT {lo} THEN 'yuksek' WHEN {lo} AND NOT {h} THEN 'dusuk' ELSE 'llm' END"


SEVERITY_RULE_TRIAGE_SQL = (
    f"SELECT link, clean_text, {_decision('clean_text')} AS rule_decision FROM ({cleaned_raw()}) "
    "WHERE clean_text IS NOT NULL")
LABEL_BACKLOG_SQL = (
    "WITH t AS (SELECT clean_text, count(*) AS n_complaints, bool_or(rule_decision = 'llm') AS undecided "
    f"FROM ({SEVERITY_RULE_TRIAGE_SQL}) WHERE trim(regexp_replace(clean_text, '[\\s\\p{{Z}}]', ' ', 'g')) <> '' GROUP BY 1), "
    "b AS (SELECT t.clean_text, n_complaints, undecided AND NOT EXISTS (SELECT 1 FROM text_labels l WHERE l.clean_text = t.clean_text "
    "AND l.severity IN ('yuksek', 'orta', 'dusuk')) AS needs_severity, NOT EXISTS (SELECT 1 FROM text_labels l WHERE l.clean_text = t.clean_text "
    "AND l.servqual_dimension IN ('Reliability', 'Responsiveness', 'Assurance', 'Empathy', 'Tangibles')) AS needs_dimension FROM t) "
    "SELECT * FROM b WHERE needs_severity OR needs_dimension")
RULE_MODEL_AGREEMENT_SQL = (
    f"SELECT {_decision('clean_text')} AS rule_decision, severity, count(*) AS n_complaints "
    "FROM labeled_complaints GROUP BY 1, 2")
SEVERITY_KEYWORD_HITS_SQL = (
    "WITH k AS (SELECT DISTINCT keyword FROM keyword_rules WHERE rule_set IN ('severity_high', 'severity_low')), "
    "m AS (SELECT l.rowid AS rid, k.keyword FROM (SELECT row_number() OVER () AS rowid, " + ulower("clean_text") + " AS t "
    "FROM labeled_complaints) l JOIN k ON strpos(l.t, k.keyword) > 0), "
    "n AS (SELECT rid, count(*) AS nk FROM m GROUP BY rid) "
    "SELECT r.rule_set, r.keyword, count(m.rid) AS n_complaints, count(m.rid) FILTER (WHERE n.nk = 1) AS n_exclusive "
    "FROM keyword_rules r LEFT JOIN m ON m.keyword = r.keyword LEFT JOIN n ON n.rid = m.rid "
    "WHERE r.rule_set IN ('severity_high', 'severity_low') GROUP BY r.rule_id, r.rule_set, r.keyword")
_DIM = ("coalesce((SELECT arg_min(r.label, r.priority) FROM keyword_rules r WHERE r.rule_set = 'dimension' "
        "AND strpos({r}, r.keyword) > 0), 'Anlasilmayan_Cevap_' || substr({r}, 1, 20))")
_REPLY = ulower("regexp_replace(coalesce(reply, ''), '^\\s+|\\s+$', '', 'g')")
CALL_LABEL_SQL = (
    "CASE WHEN error IS NOT NULL THEN 'Baglanti_Hatasi_' || error "
    "WHEN http_status IS DISTINCT FROM 200 THEN 'API_Hata_Kodu_' || coalesce(CAST(http_status AS VARCHAR), '') "
    f"ELSE {_DIM.format(r=_REPLY)} END")
NORMALIZE_DIMENSION_REPLIES_SQL = (
    f"SELECT call_id, request_id, link, {CALL_LABEL_SQL} AS servqual_dimension FROM dimension_replies")
RESOLVE_DIMENSION_REQUESTS_SQL = (
    "SELECT request_id, link, n_attempts, CASE WHEN trim(regexp_replace(text_sent, '\\s', ' ', 'g')) = '' "
    f"THEN 'Unclassified' ELSE {CALL_LABEL_SQL} END AS servqual_dimension FROM (SELECT *, count(*) OVER "
    "(PARTITION BY request_id) AS n_attempts, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, "
    "call_id DESC) AS rn FROM dimension_replies) WHERE rn = 1")
DEDUP_LOOKUP_BY_TEXT_SQL = (
    "SELECT clean_text, link, brand FROM (SELECT *, row_number() OVER (PARTITION BY clean_text ORDER BY link ASC "
    f"NULLS LAST, brand ASC NULLS LAST) AS rn FROM ({cleaned_raw()}) WHERE clean_text IS NOT NULL) WHERE rn = 1")
REATTACH_LABELS_TO_COMPLAINTS_SQL = (
    "SELECT k.brand, l.servqual_dimension, l.severity, k.link, l.clean_text FROM text_labels l "
    f"JOIN ({DEDUP_LOOKUP_BY_TEXT_SQL}) k ON l.clean_text = k.clean_text")
RECONCILE_REATTACH_SQL = (
    "SELECT count(*) AS rows_before, count(k.clean_text) AS rows_after, count(*) - count(k.clean_text) AS rows_lost, "
    f"count(*) = count(k.clean_text) AS lossless FROM text_labels l LEFT JOIN ({DEDUP_LOOKUP_BY_TEXT_SQL}) k "
    "ON l.clean_text = k.clean_text")
IDENTICAL_TEXT_GROUPS_SQL = (
    "SELECT clean_text, count(*) AS n_links, count(DISTINCT brand) AS n_brands, min(link) AS kept_link "
    f"FROM ({cleaned_raw()}) WHERE clean_text IS NOT NULL GROUP BY clean_text HAVING count(*) >= 2")
UNMATCHED_TEXT_LABELS_SQL = (
    "SELECT clean_text, count(*) AS n_rows FROM text_labels WHERE clean_text NOT IN "
    f"(SELECT clean_text FROM ({cleaned_raw()}) WHERE clean_text IS NOT NULL) GROUP BY clean_text")
CONFLICTING_TEXT_LABELS_SQL = (
    "SELECT clean_text, count(*) AS n_rows, count(DISTINCT (severity, servqual_dimension)) AS n_label_pairs, "
    "list_sort(list(DISTINCT severity) FILTER (WHERE severity IS NOT NULL)) AS severities, "
    "list_sort(list(DISTINCT servqual_dimension) FILTER (WHERE servqual_dimension IS NOT NULL)) AS dimensions "
    "FROM text_labels GROUP BY clean_text HAVING count(DISTINCT (severity, servqual_dimension)) >= 2")
COMPACT_LABELED_TABLE_SQL = "SELECT DISTINCT * FROM labeled_complaints"
LINK_FANOUT_AUDIT_SQL = (
    "SELECT link, count(*) AS n_rows, count(DISTINCT clean_text) AS n_texts, count(DISTINCT severity) AS n_severities, "
    "count(DISTINCT servqual_dimension) AS n_dimensions FROM labeled_complaints WHERE link IS NOT NULL "
    "GROUP BY link HAVING count(*) >= 2")
UNPACK_SEVERITY_REPLIES_SQL = (
    "WITH r AS (SELECT batch_id, links, texts, regexp_extract(reply, '(?s)\\{.*\\}') AS part FROM severity_replies), "
    "e AS (SELECT batch_id, links, texts, part, unnest(range(len(texts))) AS pos FROM r), "
    "v AS (SELECT batch_id, CAST(pos AS INTEGER) AS position, links[pos + 1] AS link, texts[pos + 1] AS clean_text, "
    "CASE WHEN part <> '' AND coalesce(try(json_type(part)) = 'OBJECT', false) "
    "AND json_type(part, '$.\"' || pos || '\"') = 'VARCHAR' THEN part->>('$.\"' || pos || '\"') END AS val FROM e) "
    "SELECT batch_id, position, link, clean_text, "
    "CASE WHEN val IN ('yuksek', 'orta', 'dusuk') THEN val ELSE 'orta' END AS severity, "
    "CASE WHEN val IN ('yuksek', 'orta', 'dusuk') THEN 'model' ELSE 'fallback' END AS severity_source FROM v")

# Building blocks reused by the reference SQL of the whole labelling flow.
_DECISION_SQL_PARTS = (SEVERITY_RULE_TRIAGE_SQL, UNPACK_SEVERITY_REPLIES_SQL, RESOLVE_DIMENSION_REQUESTS_SQL)
