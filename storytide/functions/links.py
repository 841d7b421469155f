"""Domain extraction and canonicalisation of story URLs, by case-sensitive string matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# These define a stored domain: the host after an optional HTTP(S) scheme, without leading `www.`.
HOST_PATTERN = r"^(?:https?://)?([^/:]+)"
WWW_PATTERN = r"^www\."


def extract_domain(url: Column | str) -> Column:
    """Extract a URL's domain, or null if absent. Only handles HTTP(S): `ftp://a` gives `ftp`."""
    host = F.nullif(F.regexp_extract(url, HOST_PATTERN, 1), F.lit(""))
    return F.regexp_replace(host, WWW_PATTERN, "")


def canonicalise_url(url: Column | str) -> Column:
    """Strip the fragment, HTTP(S) scheme, `www.` prefix and trailing slashes from a URL."""
    stripped_url = F.regexp_replace(
        F.substring_index(url, "#", 1), r"\A(?:https?://)?(?:www\.)?", ""
    )
    return F.rtrim(stripped_url, F.lit("/"))
