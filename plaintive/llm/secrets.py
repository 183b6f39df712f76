"""Secret scan: plain credential patterns, and multipart credentials linked within scopes.

Three patterns are reported wherever they occur: assignments of a password,
secret, token or key (``assign``), cloud access ids (``access``) and long hex
strings (``hex``). Many credentials have no such shape on their own. They
consist of parts: an identifier (an access id, or a user or client name), a
secret (a long mixed string) and an endpoint (a URL, or a host setting). Such weak
parts are reported only with a complementary part in the same scope, which is
a run of text without a blank line. Parts that are strong on their own, such as
access ids, values of settings and very long secrets, are linked across the whole scope; a part
that could as well be ordinary text needs its partner near. Parts
become intervals, and each is joined with the nearest parts of the other roles.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import per_value

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account|access_?key_?id)["']?\x20*[:=]\x20*["']?([\w.@-]{3,})""",
                        re.IGNORECASE | re.ASCII)
#: An equals sign before it belongs to a setting (``KEY=value``); after it, it is padding.
MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"""\b(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp)://[^\s"'<>]+"""
                      r"""|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?([\w-]+(?:\.[\w-]+)+)""", re.IGNORECASE | re.ASCII)
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")


def entropy(value: str) -> float:
    """Bits per character of the string's own character distribution."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def looks_secret(value: str) -> bool:
    """A long string that mixes letter cases and digits as generated secrets do."""
    return (any(c.isdigit() for c in value) and any(c.islower() for c in value)
            and any(c.isupper() for c in value) and entropy(value) >= 3.5)


def is_strong(text: str, start: int, end: int) -> bool:
    """Whether a secret or an endpoint is a setting or its value; a secret of 32 characters is strong anywhere."""
    part, before = text[start:end], text[max(0, start - 8):start].rstrip("\\\"' ")
    return before.endswith(("=", ":")) or "://" not in part and (len(part) >= 32 or ":" in part or "=" in part.rstrip("="))


def linked_spans(text: str, plain: list[tuple[str, int, int]], reach: int = 400) -> list[tuple[str, int, int]]:
    """Weak parts with a complementary part in the same scope: at any distance if both are strong, else within ``reach``.

    An identifier or an endpoint needs a secret; a secret needs an
    identifier or an endpoint. Plain findings take part as partners: an access id
    is an identifier, an assignment or hex string a secret. These and identifiers are always strong.
    """
    secrets = [m.span() for m in MIXED.finditer(text) if looks_secret(m[0])]
    known = [(s, e) for kind, s, e in plain if kind != "access"]
    if not secrets and not known:
        return []
    taken = sorted((s, e) for _, s, e in plain)
    starts = [s for s, _ in taken]

    def free(span: tuple[int, int]) -> bool:
        """No plain finding covers any of it."""
        at = bisect_left(starts, span[1])
        return not any(e > span[0] for _, e in taken[max(0, at - 3):at])

    weak = {"secret": [x for x in secrets if free(x)],
            "identifier": [x for m in IDENTIFIER.finditer(text) if free(x := m.span())],
            "endpoint": [m.span() for m in ENDPOINT.finditer(text)]}
    ids = weak["identifier"] + [(s, e) for kind, s, e in plain if kind == "access"]
    partners = {"secret": sorted(ids + weak["endpoint"])}
    partners["identifier"] = partners["endpoint"] = sorted(weak["secret"] + known)
    strong = {*ids, *known, *(x for kind in ("secret", "endpoint") for x in weak[kind] if is_strong(text, *x))}
    strong_partners = {kind: [x for x in spans if x in strong] for kind, spans in partners.items()}
    breaks = [m.start() for m in BLANK_LINE.finditer(text)]
    return [(kind, *x) for kind, spans in weak.items() for x in spans
            if _has_partner(x, partners[kind], breaks, reach)
            or x in strong and _has_partner(x, strong_partners[kind], breaks, len(text))]


def _has_partner(span: tuple[int, int], others: list[tuple[int, int]], breaks: list[int], reach: int) -> bool:
    """Whether the nearest interval before or after ``span`` is within reach and in its scope."""
    at = bisect_left(others, span)
    for start, end in others[max(0, at - 1):at + 2]:
        low, high = min(end, span[1]), max(start, span[0])
        if (start, end) != span and high - low <= reach and bisect_left(breaks, low) == bisect_left(breaks, high):
            return True
    return False


def scan(text: str | None) -> list[tuple[str, int, int]]:
    """Every finding of one text, ordered by start and then by kind; offsets count code points."""
    if not text:
        return []
    plain = plain_spans(text)
    return sorted(plain + linked_spans(text, plain), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_secrets(docs: DataFrame, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out``, the array of (kind, start, end) findings of each whole text.

    A null or empty text has none. Every row and every other column stays; a
    column already called ``out`` is replaced.
    """
    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    as_rows = lambda text: [{"kind": k, "start": s, "end": e} for k, s, e in scan(text)]
    return docs.withColumn(out, per_value(docs.sparkSession, as_rows, kind, F.col(text_col)))


def redact(text: str | None, mark: str = "[REDACTED]") -> str | None:
    """The text with every finding replaced by ``mark``; overlapping findings become one mark."""
    spans = scan(text)
    if not spans:
        return text
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every finding in ``text_col``; texts without findings, nulls included, stay as they are."""
    return docs.withColumn(text_col, per_value(docs.sparkSession, redact, "string", F.col(text_col)))


def listed(spans, kinds: tuple[str, ...] | None = None):
    """``kind:start:end`` of each span, comma-joined, as a SQL expression."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
