"""Tag-family column builders.  Each returns an ``array<string>`` column whose
entries are tag names; a profile counts every entry with weight 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.text import col_of, not_blank

STRING_LIST = T.ArrayType(T.StringType())


def empty_tags() -> Column:
    """An empty ``array<string>`` of tags."""
    return F.array().cast(STRING_LIST)

# Tag given when an app has neither a name nor a dictionary entry ("other").
UNKNOWN_APP_TAG = "其他"

# Operating-system, network and carrier codes (exact, case-sensitive matches).
OS_CODES = [(1, "D00010001"), (2, "D00010002"), (3, "D00010003")]
OS_OTHER = "D00010004"
NETWORK_CODES = [("Wifi", "D00020001"), ("4G", "D00020002"), ("3G", "D00020003"),
                 ("2G", "D00020004")]
NETWORK_OTHER = "D00020005"
# China Mobile, China Unicom and China Telecom, as the log spells them.
CARRIER_CODES = [("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003")]
CARRIER_OTHER = "D00030004"

KEYWORD_MIN_LEN, KEYWORD_MAX_LEN = 3, 8


def _chain(c: Column, pairs, other: str) -> Column:
    out = None
    for value, code in pairs:
        cond = c == F.lit(value)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return F.coalesce(out.otherwise(F.lit(other)), F.lit(other))


def os_code(c: str | Column = "client") -> Column:
    """Operating-system code of ``client`` (1, 2, 3, anything else)."""
    return _chain(col_of(c), OS_CODES, OS_OTHER)


def network_code(c: str | Column = "networkmannername") -> Column:
    """Network code of ``networkmannername`` (Wifi, 4G, 3G, 2G, anything else; case-sensitive)."""
    return _chain(col_of(c), NETWORK_CODES, NETWORK_OTHER)


def carrier_code(c: str | Column = "ispname") -> Column:
    """Carrier code of ``ispname`` (the three carriers, anything else)."""
    return _chain(col_of(c), CARRIER_CODES, CARRIER_OTHER)


def slot_tags(type_col: str = "adspacetype", name_col: str = "adspacetypename") -> Column:
    """``LC`` + two-digit slot type (types 1-9 padded, larger as is), then ``LN`` + slot name."""
    t = F.col(type_col)
    lc = F.when(t > 9, F.concat(F.lit("LC"), t.cast("string"))).when(
        t >= 1, F.concat(F.lit("LC0"), t.cast("string")))
    ln = F.when(not_blank(name_col), F.concat(F.lit("LN"), F.col(name_col)))
    return F.array_compact(F.array(lc, ln))


def app_tags(name_col: str = "appname", dictionary_name: str | Column | None = None) -> Column:
    """``APP`` + the app name, else the dictionary name of the app id, else ``APP其他``."""
    fallback = col_of(dictionary_name) if dictionary_name is not None else F.lit(None)
    name = F.coalesce(F.when(not_blank(name_col), F.col(name_col)), fallback,
                      F.lit(UNKNOWN_APP_TAG))
    return F.array(F.concat(F.lit("APP"), name))


def app_raw_tags(name_col: str = "appname") -> Column:
    """``APP``, a space and the stored name; NULL is written ``null``."""
    return F.array(F.concat(F.lit("APP "), F.coalesce(F.col(name_col), F.lit("null"))))


def device_tags() -> Column:
    """The operating-system, network and carrier codes of a row, always three tags."""
    return F.array(os_code(), network_code(), carrier_code())


def location_tags(province: str = "provincename", city: str = "cityname") -> Column:
    """``ZP`` + province and ``ZC`` + city, each unless blank."""
    zp = F.when(not_blank(province), F.concat(F.lit("ZP"), F.col(province)))
    zc = F.when(not_blank(city), F.concat(F.lit("ZC"), F.col(city)))
    return F.array_compact(F.array(zp, zc))


def keyword_words(keywords_col: str = "keywords") -> Column:
    """Words between ``|`` separators, empty ones included; NULL keywords give none."""
    return F.coalesce(F.split(F.col(keywords_col), "[|]", -1), empty_tags())


def keep_word(w: Column, stopwords: Sequence[str]) -> Column:
    """Whether a keyword word is 3 to 8 code points long and not a stop word."""
    ok = F.length(w).between(KEYWORD_MIN_LEN, KEYWORD_MAX_LEN)
    if stopwords:
        ok = ok & ~w.isin(list(stopwords))
    return ok


def kept_keywords(stopwords: Sequence[str], keywords_col: str = "keywords") -> Column:
    """Kept words in order, repeats included: 3 to 8 code points and not a stop word."""
    return F.filter(keyword_words(keywords_col), lambda w: keep_word(w, stopwords))


def keyword_tags(stopwords: Sequence[str], keywords_col: str = "keywords") -> Column:
    """Kept keywords as ``K`` tags, in order, repeats kept."""
    return F.transform(kept_keywords(stopwords, keywords_col), lambda w: F.concat(F.lit("K"), w))
