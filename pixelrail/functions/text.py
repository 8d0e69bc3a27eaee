"""Column rules for search terms, style attributes and thumbnail URLs.

Every function takes and returns a ``Column`` and uses only built-in Spark
expressions, so it runs inside whole-stage code generation and also works on
lambda variables of ``transform``/``filter``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Term rule: runs of ASCII white space (space, tab, LF, VT, FF, CR).
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]+"
# Term rule: every character outside this set is deleted
# (A-Z, a-z, 0-9, '-', space, backslash, '^', '_' and backtick).
TERM_DROPPED_CHARS = r"[^A-Za-z0-9\- \\^_`]"

# Thumbnail rules: marker and suffixes of the small thumbnail address.
BACKGROUND_IMAGE = "background-image:"
SMALL_SUFFIX = "_s.jpg"
DEFAULT_HOST_TOKEN = "staticsnap"
DEFAULT_URL_SUFFIX = ".jpg"
DEFAULT_SEARCH_HOST = "www.staticsnap.test"


def normalize_term(value: Column) -> Column:
    """Search term of a raw phrase or label line (never null for a non-null line).

    Text before the first ``, [ ] ( )``; white-space runs to one space; delete
    characters outside the kept set; trim spaces; lower case. The collapse runs
    before the delete, so ``'a & b'`` becomes ``'a  b'``.
    """
    head = F.regexp_extract(value, r"^[^,\[\]()]*", 0)
    collapsed = F.regexp_replace(head, ASCII_WHITESPACE, " ")
    kept = F.regexp_replace(collapsed, TERM_DROPPED_CHARS, "")
    return F.lower(F.trim(kept))


def style_url(style: Column) -> Column:
    """URL inside ``background-image: url(...)`` of a style attribute, else null.

    From the marker on, the first ``)`` must follow the first ``(`` and the
    text between them must be non-empty.
    """
    at = F.instr(style, BACKGROUND_IMAGE)
    rest = F.when(at > 0, style.substr(at, F.length(style) - at + 1))
    open_at = F.instr(rest, "(")
    close_at = F.instr(rest, ")")
    inner = rest.substr(open_at + 1, close_at - open_at - 1)
    return F.when((open_at > 0) & (close_at > open_at + 1), inner)


def thumb_a(url: Column) -> Column:
    """Small-thumbnail address of a tile URL (search-page rule).

    Prefix ``http:`` unless the URL starts with ``http``; then, unless it ends
    with ``_s.jpg``, replace its last 6 characters by ``_s.jpg`` when it is
    longer than 10 characters.
    """
    full = F.when(url.startswith("http"), url).otherwise(F.concat(F.lit("http:"), url))
    n = F.length(full)
    return (
        F.when(full.endswith(SMALL_SUFFIX), full)
        .when(n > 10, F.concat(full.substr(F.lit(1), n - 6), F.lit(SMALL_SUFFIX)))
        .otherwise(full)
    )


def is_thumb_line(value: Column, host: str = DEFAULT_HOST_TOKEN, suffix: str = DEFAULT_URL_SUFFIX) -> Column:
    """URL-list line test: contains the host token, ends with the suffix and
    contains ``http:`` (all case-sensitive, on the raw value)."""
    return value.contains(host) & value.endswith(suffix) & value.contains("http:")


def thumb_b(value: Column) -> Column:
    """Small-thumbnail address of a qualifying URL-list line.

    From the first ``http:`` to the end, minus the last 4 characters, plus
    ``_s.jpg`` (also when it already ends with ``_s.jpg``).
    """
    at = F.instr(value, "http:")
    tail_len = F.length(value) - at + 1
    return F.concat(value.substr(at, tail_len - 4), F.lit(SMALL_SUFFIX))


def search_url(term: Column, page: Column, host: str = DEFAULT_SEARCH_HOST) -> Column:
    """Search-page address; quotes, spaces and other characters are not encoded."""
    return F.concat(
        F.lit(f"https://{host}/search/?text=\""), term, F.lit("\"&page="), page.cast("string")
    )


def java_hash(value: Column) -> Column:
    """32-bit string hash: ``h = 31*h + c`` over UTF-16 code units, signed wrap.

    Characters above U+FFFF count as two code units; the empty string gives 0.
    Arithmetic runs in 64 bits modulo 2^32 so ANSI overflow checks never fire.
    """
    units = F.hex(F.encode(value, "UTF-16BE"))
    n_units = (F.length(units) / 4).cast("int")
    folded = F.aggregate(
        F.sequence(F.lit(0), n_units - 1),
        F.lit(0).cast("long"),
        lambda acc, i: F.pmod(
            acc * 31 + F.conv(units.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("long"),
            F.lit(4294967296),
        ),
    )
    unsigned = F.when(value.isNull(), F.lit(None)).when(n_units == 0, F.lit(0).cast("long")).otherwise(folded)
    return F.when(unsigned >= 2147483648, unsigned - 4294967296).otherwise(unsigned).cast("int")


def hash_name(value: Column) -> Column:
    """Saved-file name of a URL: its string hash in decimal plus ``.jpg``."""
    return F.concat(java_hash(value).cast("string"), F.lit(".jpg"))


def folder_of(origin: Column) -> Column:
    """Percent-decoded (UTF-8) path segment just before the file name."""
    segment = F.regexp_extract(origin, r"([^/]*)/[^/]*$", 1)
    # url_decode also maps '+' to a space; keep a literal '+' as it is.
    protected = F.replace(segment, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), segment)
