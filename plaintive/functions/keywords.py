"""Keyword rules: plain substring tests, first matching rule by priority.

Rules live in a table ``(rule_id, rule_set, priority, label, keyword)``.
Lower priority wins; a keyword matches when it occurs anywhere in the text
(no regex, no word boundaries), so rule order beats position in the text.

The table is a reference table of fixed size. A rule set enters a query as one
constant array, whatever its length, so the same expression serves stored
tables and streams, without a join or a shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import once


@dataclass(frozen=True)
class RuleSet:
    """One rule set; ``entries`` holds (priority, label, keyword) in order of priority."""

    name: str
    entries: tuple[tuple[int, str, str], ...]

    def keywords(self) -> list[str]:
        return [k for _, _, k in self.entries]


def load_rule_set(rules: DataFrame, rule_set: str) -> RuleSet:
    """Read one rule set of the rule table; rules without a keyword are left out."""
    rows = (rules.filter((F.col("rule_set") == rule_set) & F.col("keyword").isNotNull())
            .select("priority", "label", "keyword").collect())
    return RuleSet(rule_set, tuple(sorted((int(r.priority), r.label, r.keyword) for r in rows)))


def _constant(rows: list, ddl: str) -> Column:
    """An array as one constant, which Spark evaluates once for the whole query."""
    return F.from_json(F.lit(json.dumps(rows)), ddl)


def _quote(keyword: str) -> str:
    return "\\Q" + keyword.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def matching_rules(text: Column, rs: RuleSet, whole_tokens: bool = False) -> Column:
    """The rules ``(priority, label, keyword)`` with a keyword in ``text``, in order of priority.

    With ``whole_tokens`` a keyword must stand alone: no letter or digit right before or after it.
    """
    rows = [{"priority": p, "label": label, "keyword": k} for p, label, k in rs.entries]
    if whole_tokens:
        for row in rows:
            row["pattern"] = "(?<![\\p{L}\\p{N}])" + _quote(row["keyword"]) + "(?![\\p{L}\\p{N}])"
        rules = _constant(rows, "array<struct<priority:int,label:string,keyword:string,pattern:string>>")
        return once(text, lambda t: F.filter(rules, lambda r: F.rlike(t, r["pattern"])))
    rules = _constant(rows, "array<struct<priority:int,label:string,keyword:string>>")
    return once(text, lambda t: F.filter(rules, lambda r: F.call_function("instr", t, r["keyword"]) > 0))


def keyword_bits(text: Column, groups: list[tuple[list[str], int]]) -> Column:
    """Bitwise OR of ``bit`` over every ``(keywords, bit)`` group with a keyword in ``text``; 0 for a NULL text."""
    entries = _constant([{"k": k, "b": bit} for kws, bit in groups for k in kws], "array<struct<k:string,b:int>>")

    def with_bit(t: Column, bits: Column, e: Column) -> Column:
        return bits.bitwiseOR(F.when(F.call_function("instr", t, e["k"]) > 0, e["b"]).otherwise(F.lit(0)))

    return once(text, lambda t: F.aggregate(entries, F.lit(0), lambda bits, e: with_bit(t, bits, e)))


def first_label(text: Column, rs: RuleSet, whole_tokens: bool = False) -> Column:
    """Label of the smallest-priority rule with a keyword in ``text``; NULL when none matches.

    With ``whole_tokens`` a keyword must stand alone (not inside a longer
    word), so short keywords stop capturing unrelated brands.
    """
    return F.get(matching_rules(text, rs, whole_tokens), F.lit(0))["label"]


def substring_matches(keys: DataFrame, key_col: str, rs: RuleSet) -> DataFrame:
    """All ``(key, priority, label, keyword)`` with the keyword a substring of the key; repeated rules once."""
    return keys.select(key_col, F.inline(F.array_distinct(matching_rules(F.col(key_col), rs))))


def classify(df: DataFrame, text_col: str, rs: RuleSet, out_col: str, whole_tokens: bool = False) -> DataFrame:
    """Add ``out_col``: label of the first matching rule for ``text_col``, NULL if none."""
    return df.withColumn(out_col, first_label(F.col(text_col), rs, whole_tokens))
