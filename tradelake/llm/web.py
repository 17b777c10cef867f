"""Column expressions for parsing URLs and HTML."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
)

# Common second-level labels under country-code TLDs, as in co.uk or com.br.
REGISTRY_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[/!?a-z][^<>]*>"
)
# HTML entities to decode. The ampersand comes last to avoid double unescaping.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``. Empty if missing."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment. Empty if the URL has no host component."""
    return _extract_url_part(url, 2)


def normalize_host(host: Column | str) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(host, r"(?s)^.*@|\.?(?::\d*)?\z", "")


def extract_public_suffix(
    site: Column | str, public_suffixes: Sequence[str] = ()
) -> Column:
    """Extract the longest match in ``public_suffixes``, or else the registry suffix. Empty for an IP address."""
    return regexp_extract(site, rf"(?:^|\.)({_suffix_pattern(public_suffixes)})\z", 1)


def extract_registered_domain(
    site: Column | str, public_suffixes: Sequence[str] = ()
) -> Column:
    """Extract the registered domain (public suffix plus one label), falling back to the site itself."""
    domain = regexp_extract(
        site, rf"(?:^|\.)([^.]+\.(?:{_suffix_pattern(public_suffixes)}))\z", 1
    )
    return coalesce(nullif(domain, lit("")), site)


def extract_visible_text(html: Column | str) -> Column:
    """Strip comments, scripts, styles and tags from HTML, and decode common entities."""
    text = regexp_replace(html, _MARKUP_PATTERN, " ")
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def declared_language(html: Column | str) -> Column:
    """Extract the language code, without region, from ``<html>`` or else a content-language tag. Null if missing."""
    code_pattern = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    patterns = (
        rf"(?i)<html\b[^<>]*?[\s:]lang{code_pattern}",
        rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{code_pattern}",
    )
    return lower(
        coalesce(
            *(nullif(regexp_extract(html, pattern, 1), lit("")) for pattern in patterns)
        )
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _suffix_pattern(public_suffixes: Sequence[str]) -> str:
    escaped_suffixes = (rf"\Q{suffix}\E" for suffix in public_suffixes)
    return "|".join(
        [
            *escaped_suffixes,
            rf"(?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}",
            r"\p{L}[^.]*",
        ]
    )
