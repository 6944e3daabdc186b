"""Folding logged URL variants of one page into one canonical spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://authority path ?query #fragment
URL = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
# Query parameters that only track a campaign or click and never change the page.
TRACKING_PARAMS = r"(^|&)(utm_[^=&]*|fbclid|gclid)(=[^&]*)?(?=&|\z)"


def canonical_page(page) -> Column:
    """A URL with scheme and host lower-cased, http as https, no trailing slash on the
    path (the root stays '/'), tracking parameters and fragment dropped. Text that is
    not an absolute URL is returned unchanged."""
    page = F.col(page) if isinstance(page, str) else page
    scheme = F.lower(F.regexp_extract(page, URL, 1))
    scheme = F.when(scheme == "http", F.lit("https")).otherwise(scheme)
    host = F.lower(F.regexp_extract(page, URL, 2))
    path = F.regexp_replace(F.regexp_extract(page, URL, 3), "/+$", "")
    path = F.when(path == "", F.lit("/")).otherwise(path)
    params = F.regexp_replace(F.regexp_replace(F.regexp_extract(page, URL, 4), r"^\?", ""), TRACKING_PARAMS, "")
    params = F.regexp_replace(params, "^&", "")
    query = F.when(params == "", F.lit("")).otherwise(F.concat(F.lit("?"), params))
    return F.when(page.rlike(URL), F.concat(scheme, F.lit("://"), host, path, query)).otherwise(page)
