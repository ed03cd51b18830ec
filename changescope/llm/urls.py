"""Column expressions for parsing and normalizing URLs. Malformed URLs never raise an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, host, port, path and query. Early WARC files wrap URLs in angle brackets.
_URL_PATTERN = (
    r"^\s*<?(?:([A-Za-z][A-Za-z0-9+.-]*):)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s>]*)(?::(\d*))?"
    r"([^?#>]*)(?:\?([^#>]*))?"
)
# Tracking parameters, which identify the traffic source rather than the resource.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[^=]*|fbclid|gclid|msclkid)(?:=|$)|^$"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.trim(url), _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without a leading ``www.`` or trailing dot, or null if there is no host."""
    return F.nullif(
        F.regexp_replace(F.lower(_extract_url_part(url, 2)), r"^www\.|\.$", ""),
        F.lit(""),
    )


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL to ``host[:port]/path[?query]``, or return null if it has no host.

    As in web archive indexes, the scheme, credentials, ``www.``, default port and fragment are dropped, and query
    parameters are sorted. Tracking parameters are also dropped. The path is left unchanged.
    """
    scheme_and_port = F.concat(
        F.lower(_extract_url_part(url, 1)), F.lit(":"), _extract_url_part(url, 3)
    )
    query_params = F.sort_array(
        F.filter(
            F.split(_extract_url_part(url, 5), "&"),
            lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    return F.concat(
        extract_host(url),
        F.regexp_replace(scheme_and_port, r"^(?:http:80|https:443|[^:]*:)$|^[^:]+", ""),
        F.regexp_replace(_extract_url_part(url, 4), "^$", "/"),
        F.regexp_replace(F.array_join(query_params, "&"), "^(?=.)", "?"),
    )
