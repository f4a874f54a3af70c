"""Text cleaning expressions. All but ``decode_entities`` run inside the JVM."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# A tag is the shortest span from '<' to the next '>' with no line feed inside.
TAG_PATTERN = r"<[^>\n]*>"
# Tokens: maximal runs of Unicode letters, digits and underscore, two or more long.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# URL authority: after the first '//', up to '/', '?' or '#'.
AUTHORITY_PATTERN = r"//([^/?#]*)"
# Leading and trailing Unicode white space.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(c: Column | str) -> Column:
    """Delete markup tags. Not an HTML parser: text between tags is kept."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


@pandas_udf(T.StringType())
def decode_entities(s: pd.Series) -> pd.Series:
    """Decode named (HTML5) and numeric character references once."""
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def normalize_label(c: Column | str) -> Column:
    """Trim and lower-case a categorical label such as a job type or channel."""
    return F.lower(strip_space(c))


@pandas_udf(T.StringType())
def composed(s: pd.Series) -> pd.Series:
    """Unicode composition (NFC): a base character and its marks become one character."""
    return s.str.normalize("NFC")


def comparable_name(c: Column | str) -> Column:
    """A name as it compares: composed, lower-cased, white space runs as one space, none at the ends. NULL when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(composed(_col(c))), r"\p{IsWhite_Space}+", " ")), F.lit(""))


def url_domain(c: Column | str) -> Column:
    """Publisher domain: the URL authority without one leading 'www.'.

    Case, port and user info are kept; a URL without '//' gives ''.
    """
    authority = F.regexp_extract(_col(c), AUTHORITY_PATTERN, 1)
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(
        F.regexp_replace(authority, r"^www\.", ""))


def parse_price(c: Column | str) -> Column:
    """Base-10 integer price; NULL, empty or non-integer text gives 0."""
    text = _col(c)
    parsed = F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("long"))
    return F.coalesce(parsed, F.lit(0).cast("long"))


def parse_compact_date(c: Column | str, allow_iso: bool = False) -> Column:
    """Date from exactly eight digits ``yyyyMMdd`` forming a real date, else NULL.

    With ``allow_iso`` the form ``yyyy-MM-dd`` is read as well.
    """
    text = _col(c)
    result = F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
    if allow_iso:
        result = result.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                             F.try_to_date(text, "yyyy-MM-dd"))
    return result


_RFC2822_BODY = r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4})\s*$"


def parse_rfc2822_instant(c: Column | str) -> Column:
    """Instant of an RFC 2822 date such as 'Mon, 08 Jan 2024 08:26:32 +0900'; NULL if unreadable."""
    body = F.regexp_extract(_col(c), _RFC2822_BODY, 1)
    return F.try_to_timestamp(F.nullif(body, F.lit("")), F.lit("d MMM yyyy HH:mm:ss Z"))


def parse_rfc2822_local_day(c: Column | str) -> Column:
    """Calendar day as written in an RFC 2822 date (its own offset); NULL if unreadable."""
    instant = parse_rfc2822_instant(c)
    body = F.regexp_extract(_col(c), _RFC2822_BODY, 1)
    day_text = F.regexp_extract(body, r"^(\d{1,2} [A-Za-z]{3} \d{4})", 1)
    return F.when(instant.isNotNull(), F.try_to_date(day_text, "d MMM yyyy"))


def split_keywords(c: Column | str) -> Column:
    """Comma-separated text to a list: pieces trimmed, empties dropped, order and repeats kept."""
    pieces = F.transform(F.split(_col(c), ","), lambda p: strip_space(p))
    return F.filter(pieces, lambda p: F.length(p) > 0)


def tokens(c: Column | str) -> Column:
    """Lower-cased word tokens of a text column as an array (NULL text gives NULL)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)
