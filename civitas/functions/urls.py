"""URL string cuts and profile URL builders.

These are plain string cuts, not a URL parser: nothing is decoded and a
fragment stays attached, which keeps them cheap and predictable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.functions._util import col

# Schemes removed before the host is cut out.
HOST_SCHEMES = ("android-app://", "http://", "https://")


def _strip(c: Column, prefixes) -> Column:
    for p in prefixes:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


def url_host(c) -> Column:
    """Schemes removed, cut before the first '/', then before the first '?'; a port stays."""
    stripped = _strip(col(c), HOST_SCHEMES)
    return F.split_part(F.split_part(stripped, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(c) -> Column:
    """Path without the leading slash or the query; a bare host returns itself."""
    s = _strip(col(c), ("http://", "https://"))
    slash = F.nullif(F.locate("/", s), F.lit(0))
    p = F.coalesce(slash, F.locate("?", s) - 1)
    tail = F.right(s, F.length(s) - p)
    return F.split_part(tail, F.lit("?"), F.lit(1))


def url_parameter(c, name: str) -> Column:
    """Text after the first ``name=`` up to the next '&'; empty or absent gives NULL."""
    text, key = col(c), f"{name}="
    at = F.nullif(F.locate(key, text), F.lit(0))
    after = F.substring(text, at + len(key), F.length(text))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))


def first_link(c) -> Column:
    """Text from the first 'http' to the next space or the end; NULL when absent."""
    text = col(c)
    pos = F.locate("http", text)
    return F.when(pos > 0, F.substring_index(F.substring(text, pos, F.length(text)), " ", 1))


def prefixed_url(base: str, c) -> Column:
    """``base`` followed by the value; NULL stays NULL."""
    return F.concat(F.lit(base), col(c))


def rewrite_ipfs_avatar(c, gateway: str) -> Column:
    """If the text mentions 'ipfs' in any case, 'ipfs://' becomes the gateway;
    otherwise NULL."""
    v = col(c)
    return F.when(F.lower(v).contains("ipfs"), F.replace(v, F.lit("ipfs://"), F.lit(gateway)))


def allowlist_avatar(c, gateway: str, allowed_hosts) -> Column:
    """'ipfs://X' becomes gateway + X; an http(s) URL is kept when its host is
    allowed; anything else is NULL."""
    v = col(c)
    allowed = list(allowed_hosts)
    is_web = v.startswith("http://") | v.startswith("https://")
    host_ok = url_host(v).isin(allowed) if allowed else F.lit(False)
    return (F.when(v.startswith("ipfs://"), F.concat(F.lit(gateway), F.substring(v, 8, 1 << 30)))
            .when(is_web & host_ok, v))
