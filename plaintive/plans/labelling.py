"""Whole labelling flow by link: rule decisions, recorded model replies and dimension labels.

Labels stay attached to each complaint's link from start to end, so no
label has to be re-attached by text (identical texts keep their own links).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keywords import RuleSet, load_rule_set
from ..functions.text import strip_white
from ..operators import complaints as C
from ..operators import dimension as D
from ..operators import model_calls as M
from ..operators import severity as SV
from ..operators.complaints import first_per_key
from ..schemas import LABELED_COLUMNS, RULE_UNDECIDED, SEVERITY_FALLBACK, UNCLASSIFIED
from ..session import materialize
from ..sources.tables import read_table
from ._sql import brand_of, cleaned_raw
from .labels import _DECISION_SQL_PARTS, CALL_LABEL_SQL


def hybrid_severity(triage: DataFrame, replies: DataFrame) -> DataFrame:
    """Severity per triaged complaint: rule decision, else the latest recorded reply for its link, else fallback.

    ``triage`` has ``link``, ``rule_decision`` and any other columns, which stay; ``replies``
    has the columns of the recorded severity replies.
    """
    unpacked = SV.unpack_replies(replies, "replied_at").filter(F.col("link").isNotNull())
    latest = first_per_key(unpacked, ["link"], [F.col("replied_at").desc(), F.col("batch_id").desc(), F.col("position").desc()])
    joined = triage.join(latest.select("link", "severity", "severity_source"), "link", "left")
    by_rule = F.col("rule_decision") != RULE_UNDECIDED
    return joined.select(
        *[c for c in triage.columns if c != "rule_decision"],
        F.when(by_rule, F.col("rule_decision")).otherwise(F.coalesce("severity", F.lit(SEVERITY_FALLBACK))).alias("severity"),
        F.when(by_rule, "rule").otherwise(F.coalesce("severity_source", F.lit("fallback"))).alias("severity_source"))


def dimension_by_link(calls: DataFrame, dims: RuleSet) -> DataFrame:
    """The resolved dimension of each link's latest request (by its deciding call's time, then request id)."""
    resolved = D.resolve_requests(calls, dims, last_call=F.max("called_at"))
    return first_per_key(resolved.filter(F.col("link").isNotNull()), ["link"],
                         [F.col("last_call").desc(), F.col("request_id").desc()]).select("link", "servqual_dimension")


def label_by_link(cleaned: DataFrame, high: RuleSet, low: RuleSet, severity_replies: DataFrame,
                  dimension_calls: DataFrame, dims: RuleSet) -> DataFrame:
    """The labelled complaint table, one row per cleaned complaint with text."""
    triage = SV.rule_decision(cleaned.select("link", "brand", "clean_text"), "clean_text", high, low)
    labeled = hybrid_severity(triage, severity_replies).join(dimension_by_link(dimension_calls, dims), "link", "left")
    return labeled.select(*LABELED_COLUMNS)


def label_with_model(cleaned: DataFrame, high: RuleSet, low: RuleSet, dims: RuleSet, model: Callable,
                     severity_path: str, dimension_path: str, concurrency: int | None = None) -> DataFrame:
    """Label complaints by calling a model: rules first, batches for the undecided, one call per row for dimensions.

    Replies are written once to ``severity_path`` and ``dimension_path`` and
    the labels are built from those stored tables, so model calls are not
    repeated by later actions.
    """
    spark = cleaned.sparkSession
    triage = SV.rule_decision(cleaned.select("link", "clean_text"), "clean_text", high, low)
    batches = SV.batch_prompts(triage.filter(F.col("rule_decision") == RULE_UNDECIDED))
    M.ask_severity_batches(batches, model, concurrency).write.mode("overwrite").parquet(severity_path)
    M.ask_dimension_per_row(cleaned.select("link", "clean_text"), model, concurrency) \
        .write.mode("overwrite").parquet(dimension_path)
    return label_by_link(cleaned, high, low, spark.read.parquet(severity_path), spark.read.parquet(dimension_path), dims)


def _rules(spark: SparkSession, base: str, name: str) -> RuleSet:
    return load_rule_set(read_table(spark, base, "keyword_rules"), name)


def replay_answers(triage: DataFrame, answers: DataFrame, dims: RuleSet, attempts: int = 3) -> DataFrame:
    """Label triaged complaints from stored answers, which stand in for a chat model.

    The n-th call about a task and a link gets its n-th answer; a call without one
    fails with ``ReadTimeout``. One severity call is made where the rules leave the label
    open, and dimension calls are repeated after an error only. Just the answers that can be needed
    are gathered, ``attempts`` for each link and task at most.
    """
    turn = Window.partitionBy("link", "task").orderBy("answer_id")
    needed = answers.withColumn("call", F.row_number().over(turn)).filter(F.col("call") <= attempts)
    answer = F.struct("call", "http_status", "reply", "error")
    of_task = lambda task: F.sort_array(F.collect_list(F.when(F.col("task") == task, answer)))
    by_link = needed.groupBy("link").agg(of_task("severity").alias("_severity"), of_task("dimension").alias("_dimension"))

    asked = F.col("rule_decision") == RULE_UNDECIDED
    first = F.get("_severity", F.lit(0))
    told = F.when(first["error"].isNull() & (first["http_status"] == 200), SV.label_at(SV.reply_object(first["reply"]), F.lit(0)))
    silent = F.struct(F.lit(attempts).alias("call"), F.lit(None).cast("int").alias("http_status"),
                      F.lit(None).cast("string").alias("reply"), F.lit("ReadTimeout").alias("error"))
    last = F.coalesce(F.get(F.filter("_dimension", lambda x: x["error"].isNull()), F.lit(0)), F.get("_dimension", F.lit(attempts - 1)), silent)
    blank = strip_white("clean_text") == ""
    rows = triage.join(by_link, "link", "left").withColumn("_told", told).withColumn("_last", last).select("*", "_last.*")
    return D.label_from_call(rows, dims, "_label").select(
        "link", "brand", "clean_text", *_severity_of(F.col("_told")),
        F.when(blank, UNCLASSIFIED).otherwise(F.col("_label")).alias("servqual_dimension"),
        (asked.cast("bigint") + F.when(blank, 0).otherwise(F.col("call"))).alias("n_calls"))


def _severity_of(told: Column) -> list[Column]:
    """Severity and its source from the rule decision and what the model said, NULL being no label."""
    by_rule = F.col("rule_decision") != RULE_UNDECIDED
    return [F.when(by_rule, F.col("rule_decision")).otherwise(F.coalesce(told, F.lit(SEVERITY_FALLBACK))).alias("severity"),
            F.when(by_rule, "rule").when(told.isNotNull(), "model").otherwise("fallback").alias("severity_source")]


def ask_model(triage: DataFrame, model: M.Model, dims: RuleSet, concurrency: int | None = None) -> DataFrame:
    """Label triaged complaints by calling ``model``: up to 50 complaints in a severity request, one in a dimension request.

    Replies are stored before they are read, so no call is repeated for a later step.
    """
    batches = SV.batch_prompts(triage.filter(F.col("rule_decision") == RULE_UNDECIDED))
    severities = SV.unpack_replies(materialize(M.ask_severity_batches(batches, model, concurrency), "severity-replies")).select(
        F.col("link").alias("_link"), F.when(F.col("severity_source") == "model", F.col("severity")).alias("_told"))
    calls = materialize(M.ask_dimension_per_row(triage.select("link", "clean_text"), model, concurrency), "dimension-calls")
    resolved = D.resolve_requests(calls, dims).select(F.col("link").alias("_asked"), "n_attempts", "servqual_dimension")
    rows = (triage.join(severities, F.col("link").eqNullSafe(F.col("_link")) & (F.col("rule_decision") == RULE_UNDECIDED), "left")
            .join(resolved, F.col("link").eqNullSafe(F.col("_asked")), "left"))
    made = F.when(strip_white("clean_text") == "", 0).otherwise(F.col("n_attempts"))
    return rows.select("link", "brand", "clean_text", *_severity_of(F.col("_told")), "servqual_dimension",
                       ((F.col("rule_decision") == RULE_UNDECIDED).cast("bigint") + made).alias("n_calls"))


def label_with_live_model(spark: SparkSession, base: str, address: str | None = None, model_name: str = "default",
                          concurrency: int | None = None) -> DataFrame:
    """Severity and service dimension of every cleaned complaint, asking a chat model only where rules leave them open.

    With ``address``, the URL of a chat completions endpoint, the tasks call it; otherwise the table ``model_answers`` plays
    the endpoint. The labelled table is written once, and reading the result makes no calls.
    """
    cleaned = C.cleaned_texts(read_table(spark, base, "raw_complaints")).select("link", "brand", "clean_text")
    triage = SV.rule_decision(cleaned, "clean_text", _rules(spark, base, "severity_high"), _rules(spark, base, "severity_low"))
    dims = _rules(spark, base, "dimension")
    if address:
        labelled = ask_model(materialize(triage, "triage"), M.chat_client(address, model_name), dims, concurrency)
    else:
        labelled = replay_answers(triage, read_table(spark, base, "model_answers"), dims)
    return materialize(labelled, "labelled")


def severity_labels_hybrid(spark: SparkSession, base: str) -> DataFrame:
    """Final severity per cleaned complaint, with its source: rule, model or fallback."""
    cleaned = C.cleaned_texts(read_table(spark, base, "raw_complaints")).select("link", "clean_text")
    triage = SV.rule_decision(cleaned, "clean_text", _rules(spark, base, "severity_high"), _rules(spark, base, "severity_low"))
    return hybrid_severity(triage, read_table(spark, base, "severity_replies"))


def build_labeled_complaints(spark: SparkSession, base: str) -> DataFrame:
    """The labelled complaint table built by link from raw complaints and recorded model replies."""
    cleaned = C.cleaned_texts(read_table(spark, base, "raw_complaints"))
    return label_by_link(cleaned, _rules(spark, base, "severity_high"), _rules(spark, base, "severity_low"),
                         read_table(spark, base, "severity_replies"), read_table(spark, base, "dimension_replies"),
                         _rules(spark, base, "dimension"))


_TRIAGE, _UNPACK, _RESOLVE = _DECISION_SQL_PARTS
_ANSWERS = "SELECT *, row_number() OVER (PARTITION BY task, link ORDER BY answer_id) AS n FROM model_answers"
_LAST_CALL = (
    "SELECT link, n, http_status, reply, error FROM (SELECT *, row_number() OVER (PARTITION BY link ORDER BY (error IS NOT NULL), "
    f"CASE WHEN error IS NULL THEN n ELSE -n END) AS pick FROM ({_ANSWERS}) WHERE task = 'dimension' AND n <= 3) WHERE pick = 1 AND (error IS NULL OR n = 3)")
LABEL_WITH_LIVE_MODEL_SQL = (
    f"WITH s AS (SELECT link, CASE WHEN error IS NULL AND http_status = 200 THEN regexp_extract(reply, '(?s)\\{{.*\\}}') END AS part FROM ({_ANSWERS}) "
    "WHERE task = 'severity' AND n = 1), v AS (SELECT link, CASE WHEN part <> '' AND coalesce(try(json_type(part)) = 'OBJECT', false) "
    "AND json_type(part, '$.\"0\"') = 'VARCHAR' THEN part->>'$.\"0\"' END AS val FROM s), "
    f"d AS (SELECT link, n, {CALL_LABEL_SQL} AS label FROM ({_LAST_CALL})), "
    "t AS (SELECT *, trim(regexp_replace(clean_text, '[\\s\\p{Z}]', ' ', 'g')) = '' AS blank, rule_decision = 'llm' AS asked, "
    f"{brand_of('link')} AS brand FROM ({_TRIAGE})) "
    "SELECT t.link, brand, clean_text, CASE WHEN NOT asked THEN rule_decision WHEN val IN ('yuksek', 'orta', 'dusuk') THEN val ELSE 'orta' END AS severity, "
    "CASE WHEN NOT asked THEN 'rule' WHEN val IN ('yuksek', 'orta', 'dusuk') THEN 'model' ELSE 'fallback' END AS severity_source, "
    "CASE WHEN blank THEN 'Unclassified' ELSE coalesce(label, 'Baglanti_Hatasi_ReadTimeout') END AS servqual_dimension, "
    "CAST(asked AS BIGINT) + CASE WHEN blank THEN 0 ELSE coalesce(d.n, 3) END AS n_calls "
    "FROM t LEFT JOIN v ON v.link = t.link LEFT JOIN d ON d.link = t.link")
_LATEST_REPLY = (
    "SELECT link, severity, severity_source FROM (SELECT u.*, row_number() OVER (PARTITION BY u.link ORDER BY "
    f"s.replied_at DESC, u.batch_id DESC, u.position DESC) AS rn FROM ({_UNPACK}) u JOIN severity_replies s "
    "USING (batch_id) WHERE u.link IS NOT NULL) WHERE rn = 1")
SEVERITY_LABELS_HYBRID_SQL = (
    "SELECT t.link, t.clean_text, CASE WHEN t.rule_decision <> 'llm' THEN t.rule_decision "
    "ELSE coalesce(r.severity, 'orta') END AS severity, CASE WHEN t.rule_decision <> 'llm' THEN 'rule' "
    f"ELSE coalesce(r.severity_source, 'fallback') END AS severity_source FROM ({_TRIAGE}) t "
    f"LEFT JOIN ({_LATEST_REPLY}) r ON t.rule_decision = 'llm' AND t.link = r.link")
_DIM_BY_LINK = (
    "SELECT link, servqual_dimension FROM (SELECT d.*, row_number() OVER (PARTITION BY d.link ORDER BY w.at DESC, "
    f"d.request_id DESC) AS rn FROM ({_RESOLVE}) d JOIN (SELECT request_id, max(called_at) AS at FROM "
    "dimension_replies GROUP BY 1) w USING (request_id) WHERE d.link IS NOT NULL) WHERE rn = 1")
BUILD_LABELED_COMPLAINTS_SQL = (
    "SELECT c.brand, d.servqual_dimension, h.severity, h.link, h.clean_text FROM "
    f"({SEVERITY_LABELS_HYBRID_SQL}) h LEFT JOIN (SELECT link, brand FROM ({cleaned_raw()}) WHERE clean_text IS NOT NULL) c "
    f"ON h.link = c.link LEFT JOIN ({_DIM_BY_LINK}) d ON h.link = d.link")


def stage_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows surviving each stage, from raw records to labels, to spot where complaints drop out.

    Stages: raw rows, unique links, complaints with text, severity decided by
    rules, by the model and by the fallback, and rows of the stored labelled
    table. All counts come from one plan; the shared deduplication is
    computed once and its shuffle reused.
    """
    raw = read_table(spark, base, "raw_complaints")
    cleaned = C.clean(raw)
    hybrid = severity_labels_hybrid(spark, base)
    labeled = read_table(spark, base, "labeled_complaints")

    def rows(df: DataFrame, stages: list[tuple[str, int]], aggs: list) -> DataFrame:
        counted = df.agg(*[a.alias(name) for a, (name, _) in zip(aggs, stages)])
        entries = [F.struct(F.lit(name).alias("stage"), F.lit(pos).alias("position"),
                            F.col(name).cast("long").alias("n_rows")) for name, pos in stages]
        return counted.select(F.inline(F.array(*entries)))

    def source_count(source: str):
        return F.sum(F.when(F.col("severity_source") == source, 1).otherwise(0))

    parts = [
        rows(raw, [("raw_rows", 1)], [F.count(F.lit(1))]),
        rows(cleaned, [("unique_links", 2), ("with_text", 3)], [F.count(F.lit(1)), F.count("clean_text")]),
        rows(hybrid, [("by_rule", 4), ("by_model", 5), ("by_fallback", 6)],
             [source_count("rule"), source_count("model"), source_count("fallback")]),
        rows(labeled, [("labeled_rows", 7)], [F.count(F.lit(1))]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("stage", F.col("position").cast("int"),
                      F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))


STAGE_ROW_COUNTS_SQL = (
    "SELECT stage, CAST(position AS INTEGER) AS position, n_rows FROM (VALUES ('raw_rows', 1), ('unique_links', 2), ('with_text', 3), ('by_rule', 4), ('by_model', 5), "
    "('by_fallback', 6), ('labeled_rows', 7)) s(stage, position) JOIN (SELECT 'raw_rows' AS stage, count(*) AS n_rows "
    f"FROM raw_complaints UNION ALL SELECT 'unique_links', count(*) FROM ({cleaned_raw()}) UNION ALL "
    f"SELECT 'with_text', count(clean_text) FROM ({cleaned_raw()}) UNION ALL "
    f"SELECT 'by_' || s, (SELECT count(*) FROM ({SEVERITY_LABELS_HYBRID_SQL}) h WHERE h.severity_source = s) "
    "FROM (VALUES ('rule'), ('model'), ('fallback')) v(s) UNION ALL "
    "SELECT 'labeled_rows', count(*) FROM labeled_complaints) c USING (stage)")
