"""The wire format of complaint messages: strict JSON decoding and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import RECORD_COLUMNS, WIRE_KEYS, WIRE_SCHEMA
from .columns import once


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A double-quoted JSON string without raw control characters. Runs of plain
# characters are matched possessively, so the regex engine never recurses
# once per character on long message bodies.
_JSON_STRING = '"(?:[^"\\\\\\x00-\\x1f]++|\\\\.)*+"'


# A number outside strings, after everything since the last one.
_NUMBER = '\\G((?:[^"0-9-]++|"(?:[^"\\\\]++|\\\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Stands before a number that was put between quotes, as text and as the reader writes it into nested JSON.
_MARK = "\\u0001"


def message_text(value: Column | str) -> Column:
    """The text of a message; NULL if its bytes aren't valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _without_strings(text: Column) -> Column:
    return F.regexp_replace(text, _JSON_STRING, "")


def _is_object(text: Column, rest: Column) -> Column:
    alone, followed = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit("["), text, F.lit(",0]"))
    return F.coalesce(text.rlike("^[ \\t\\n\\r]*\\{") & ~rest.rlike("[\"']") & (F.json_array_length(alone) == 1)
                      & (F.json_array_length(followed) == 2), F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one valid JSON object (strict JSON, nothing trailing).

    Spark's JSON readers stop after the first value and accept single
    quotes, so ``{...} garbage`` or ``{'a': 1}`` would pass them. Three
    checks make the test strict: ``[text]`` must be an array of one element
    and ``[text,0]`` one of two (rejects trailing content, truncation,
    ``NaN`` and bare words: where a reader stops early, both have equal length); once every well-formed double-quoted string is
    removed, no quote character may remain (rejects single-quoted strings and
    raw control characters inside strings); and the text must start with a
    brace. Duplicate keys are accepted, the last value winning. NULL text
    gives false.
    """
    return once(_col(text), lambda t: _is_object(t, _without_strings(t)))


def _fields(text: Column, rest: Column) -> Column:
    """The four fields of a valid object. A reader rewrites numbers (1.10 becomes 1.1); between quotes, they keep their digits."""
    marked = rest.rlike("[0-9]") & ~text.contains(_MARK)
    quoted = F.when(marked, F.regexp_replace(text, _NUMBER, f'$1"\\{_MARK}$2"')).otherwise(text)

    def field(value: Column) -> Column:
        nested = F.regexp_replace(value, f'"\\{_MARK}([^"]*)"', "$1")
        return F.when(~marked, value).when(value.startswith("\x01"), F.substring(value, 2, 1 << 30)).when(value.rlike("^[\\[{]"), nested).otherwise(value)

    return once(F.from_json(quoted, WIRE_SCHEMA, {"mode": "PERMISSIVE"}),
                lambda parsed: F.struct(*[field(parsed[k]).alias(c) for k, c in zip(WIRE_KEYS, RECORD_COLUMNS)]))


def decode_value(value: Column | str) -> Column:
    """Decode a UTF-8 JSON message into a struct of ``title, body, link, collected_at``.

    An object gives its four fields (a missing key or JSON null gives NULL,
    extra keys are ignored, a number, boolean, array or object becomes its
    compact JSON text with all digits as sent, escapes are decoded and strings are otherwise kept
    exactly). NULL, empty, malformed or non-object values give four NULLs. The message is checked and parsed once, however many fields are used.
    """
    nothing = F.struct(*[F.lit(None).cast("string").alias(c) for c in RECORD_COLUMNS])
    return once(message_text(value), lambda text: once(
        _without_strings(text), lambda rest: F.when(_is_object(text, rest), _fields(text, rest)).otherwise(nothing)))


def encode_record(title: Column | str = "title", body: Column | str = "body",
                  link: Column | str = "link", collected_at: Column | str = "collected_at") -> Column:
    """One compact JSON object with the wire keys in order; NULL fields are written as null.

    Non-ASCII letters and emoji are written as themselves; only quote,
    backslash and control characters are escaped.
    """
    fields = [_col(title), _col(body), _col(link), _col(collected_at)]
    record = F.struct(*[f.alias(k) for f, k in zip(fields, WIRE_KEYS)])
    return F.to_json(record, {"ignoreNullFields": "false"})
