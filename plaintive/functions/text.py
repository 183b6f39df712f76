"""Text columns: cleaning complaint bodies and normalising brands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import SENTINEL_BODIES

# Space, tab, CR and LF: the white space that cleaning collapses. Other
# characters (no-break spaces, emoji, decomposed accents) are kept.
_CLEAN_RUN = "[ \\t\\r\\n]+"


def clean_text(body: Column | str) -> Column:
    """Normalised complaint text, or NULL for a missing or sentinel body.

    Runs of space, tab, CR and LF become one space and a leading or trailing
    space is removed; case and every other character are kept. A blank body
    gives the empty string.
    """
    body = F.col(body) if isinstance(body, str) else body
    collapsed = F.regexp_replace(body, _CLEAN_RUN, " ")
    trimmed = F.regexp_replace(collapsed, "^ | $", "")
    return F.when(body.isNull() | body.isin(*SENTINEL_BODIES), F.lit(None).cast("string")).otherwise(trimmed)


def fold_case(text: Column | str, turkish: bool = False) -> Column:
    """Lower case by Unicode default rules (İ becomes i plus a combining dot, I becomes i).

    With ``turkish``, dotted capital İ becomes i and dotless capital I
    becomes ı first, as Turkish spelling requires (``HACİZ`` -> ``haciz``).
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.lower(F.translate(text, "İI", "iı")) if turkish else F.lower(text)


def normalize_brand(brand: Column | str) -> Column:
    """Brand with leading and trailing spaces removed, then lower-cased; NULL stays NULL."""
    brand = F.col(brand) if isinstance(brand, str) else brand
    return F.lower(F.btrim(brand, F.lit(" ")))


# White space as Unicode defines it for str.strip(): ASCII space and
# controls TAB..CR, the separators FS, GS, RS, US, NEL, and every space,
# line and paragraph separator (category Z).
_WHITE = "[\\s\\x{1C}-\\x{1F}\\x{85}\\p{Z}]"


def strip_white(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (all of it, not only spaces)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, f"^{_WHITE}+|{_WHITE}+$", "")


def code_point_length(text: Column | str) -> Column:
    """Number of Unicode code points (a decomposed accent counts as two)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.char_length(text)
