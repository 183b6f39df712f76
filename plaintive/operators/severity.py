"""Severity labelling: keyword triage, batched model prompts and reply unpacking.

Keyword rules decide what they can; only undecided complaints are packed
into numbered batches for one language-model request each, and the recorded
replies are turned back into one label per complaint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keywords import RuleSet, keyword_bits
from ..functions.text import fold_case
from ..functions.wire import is_json_object
from ..schemas import RULE_UNDECIDED, SEVERITY_FALLBACK, SEVERITY_LABELS
from ..session import materialize

# Our instruction to the severity model. It names the three labels (high,
# medium, low) and asks for one JSON object from position to label.
PROMPT_HEADER = (
    "Aşağıda numaralanmış müşteri şikayetleri var. Her birinin ciddiyetini "
    "yalnızca şu etiketlerden biriyle belirt: yuksek, orta, dusuk. "
    "Yanıt olarak sadece tek bir JSON nesnesi yaz; anahtar şikayetin numarası, "
    "değer etiketi olsun. Örnek: {\"0\": \"orta\", \"1\": \"yuksek\"}\n"
    "Şikayetler:"
)


def rule_decision(df: DataFrame, text_col: str, high: RuleSet, low: RuleSet,
                  out_col: str = "rule_decision", turkish_case: bool = False) -> DataFrame:
    """Add the keyword decision: ``yuksek``, ``dusuk`` or ``llm`` (ask the model).

    The text is lower-cased by Unicode default rules; a high keyword without a
    low one gives ``yuksek``, the reverse ``dusuk``, both or neither ``llm``.
    Matching is plain substring search, so a keyword inside a longer word
    counts. ``turkish_case`` folds İ and I the Turkish way first.
    """
    mask = keyword_bits(fold_case(text_col, turkish_case), [(high.keywords(), 1), (low.keywords(), 2)])
    # mask 0: no keyword, 1: high only, 2: low only, 3: both.
    by_mask = F.array(F.lit(RULE_UNDECIDED), F.lit(SEVERITY_LABELS[0]), F.lit(SEVERITY_LABELS[2]), F.lit(RULE_UNDECIDED))
    return df.withColumn(out_col, F.element_at(by_mask, mask + 1))


def batch_prompts(undecided: DataFrame, size: int = 50, n_buckets: int | None = None,
                  key_col: str = "link", text_col: str = "clean_text",
                  header: str = PROMPT_HEADER) -> DataFrame:
    """Pack rows into batches of ``size`` rows (the last one smaller), one model request each.

    Rows are numbered without any global sort: they are hashed into
    ``n_buckets`` buckets and numbered within each bucket in key order; the
    bucket sizes (one row per bucket) give each bucket its starting offset,
    broadcast back to the rows. The resulting numbering is dense and
    deterministic (a retried task rebuilds the same batches), so every batch
    but the last is full. Each batch carries its links and texts (position i
    of both lists is row i) and the prompt: the header, then for each
    position a line break, the position, ``': '`` and the whole text.
    """
    if n_buckets is None:
        n_buckets = int(undecided.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(F.col(key_col)), F.lit(n_buckets))
    w = Window.partitionBy("_bucket").orderBy(F.col(key_col).asc_nulls_last(), F.col(text_col))
    # The numbered rows feed both the bucket sizes and the placement, so they
    # are computed once and stored in the shared folder.
    numbered = materialize(undecided.select(key_col, text_col).withColumn("_bucket", bucket)
                           .withColumn("_rn", F.row_number().over(w) - 1), "batch-rows")
    sizes = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = numbered.join(F.broadcast(offsets), "_bucket").withColumn("_g", F.col("_offset") + F.col("_rn"))
    placed = placed.withColumn("batch_id", F.floor(F.col("_g") / size).cast("long")) \
                   .withColumn("_pos", (F.col("_g") % size).cast("int"))
    batches = placed.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_pos").alias("pos"), F.col(key_col).alias("key"),
                                             F.col(text_col).alias("text")))).alias("_rows"))
    lines = F.transform("_rows", lambda r: F.concat(F.lit("\n"), r["pos"].cast("string"), F.lit(": "), r["text"]))
    return batches.select(
        F.col("batch_id").cast("long"),
        F.size("_rows").cast("int").alias("n_rows"),
        F.transform("_rows", lambda r: r["key"]).alias("links"),
        F.transform("_rows", lambda r: r["text"]).alias("texts"),
        F.concat(F.lit(header), F.array_join(lines, "")).alias("prompt"))


def reply_json_part(reply: Column) -> Column:
    """Everything from the first ``{`` to the last ``}`` of a reply, across lines ('' if none)."""
    return F.regexp_extract(reply, "(?s)\\{.*\\}", 0)


def reply_object(reply: Column) -> Column:
    """The JSON part of a reply, or NULL unless it is exactly one valid JSON object."""
    part = reply_json_part(reply)
    return F.when((part != "") & is_json_object(part), part)


def label_at(answer: Column, position: Column) -> Column:
    """The label that a :func:`reply_object` gives for a position, or NULL if it names none."""
    # Only a JSON string can render as exactly one of the labels, so the
    # rendered value alone decides; numbers, null and objects give none.
    value = F.call_function("get_json_object", answer, F.concat(F.lit("$['"), position.cast("string"), F.lit("']")))
    return F.when(value.isin(*SEVERITY_LABELS), value)


def unpack_replies(replies: DataFrame, *keep: str) -> DataFrame:
    """One row per batch position with its label and where it came from.

    When the reply is NULL, holds no braces, or its JSON part is not exactly
    one valid JSON object, every row of the batch gets the fallback label
    ``orta``. Otherwise the value under the position's decimal key decides:
    exactly ``yuksek``, ``orta`` or ``dusuk`` as a JSON string is taken from
    the model, anything else falls back. Columns named in ``keep`` come along.
    """
    rows = replies.select("batch_id", *keep, reply_object(F.col("reply")).alias("_json"), "links",
                          F.posexplode("texts").alias("position", "clean_text"))
    rows = rows.withColumn("_label", label_at(F.col("_json"), F.col("position")))
    return rows.select(
        F.col("batch_id").cast("long"), F.col("position").cast("int"),
        F.get(F.col("links"), F.col("position")).alias("link"), "clean_text",
        F.coalesce("_label", F.lit(SEVERITY_FALLBACK)).alias("severity"),
        F.when(F.col("_label").isNotNull(), "model").otherwise("fallback").alias("severity_source"), *keep)
