"""Link columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def brand_from_link(link: Column | str) -> Column:
    """The first path segment of a complaint link, by plain splitting on '/'.

    Element 3 (0-based) of the split: ``https://host/acme/x`` gives ``acme``,
    ``https://host/acme?x=1`` gives ``acme?x=1`` and ``https://host/`` the
    empty string. A NULL link, or one with fewer than three slashes, gives
    NULL without error. Case is kept.
    """
    link = F.col(link) if isinstance(link, str) else link
    return F.get(F.split(link, "/"), 3)


def absolute_link(site_root: str, href: Column | str) -> Column:
    """Site root plus a site-relative href, by plain concatenation."""
    href = F.col(href) if isinstance(href, str) else href
    return F.concat(F.lit(site_root), href)
