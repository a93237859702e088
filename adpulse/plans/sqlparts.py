"""SQL fragments shared by the reference queries (DuckDB dialect)."""

NOT_BLANK = "regexp_matches(coalesce({c}, ''), '[^\\s]')"


def not_blank(c: str) -> str:
    """SQL test that a column holds a non-white-space character."""
    return NOT_BLANK.format(c=c)


VALID_DAY = ("CASE WHEN regexp_matches(substr(requestdate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
             "AND try_strptime(substr(requestdate, 1, 10), '%Y-%m-%d') IS NOT NULL "
             "THEN substr(requestdate, 1, 10) END")

_Z = "coalesce({0}, 0)"
RM, PN, EFF, BILL, BID, WIN, ORD = (_Z.format(c) for c in (
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid"))
WON = f"({EFF} = 1 AND {BILL} = 1 AND {BID} = 1 AND {WIN} = 1 AND {ORD} <> 0)"

NESTED_MEASURES = f"""
  count_if({RM} = 1 AND {PN} IN (1, 2, 3))::BIGINT AS raw_requests,
  count_if({RM} = 1 AND {PN} IN (2, 3))::BIGINT AS valid_requests,
  count_if({RM} = 1 AND {PN} = 3)::BIGINT AS ad_requests,
  count_if({RM} IN (2, 3) AND {EFF} = 1)::BIGINT AS impressions,
  count_if({RM} = 3 AND {EFF} = 1)::BIGINT AS clicks,
  count_if({EFF} = 1 AND {BILL} = 1 AND {BID} = 1)::BIGINT AS bids,
  count_if({WON})::BIGINT AS wins,
  sum(CASE WHEN {WON} THEN coalesce(winprice, 0) ELSE 0 END) / 1000.0 AS spend,
  sum(CASE WHEN {WON} THEN coalesce(adpayment, 0) ELSE 0 END) / 1000.0 AS cost"""

PAID = f"({EFF} = 1 AND {BILL} = 1 AND {WIN} = 1)"
INDEPENDENT_MEASURES = f"""
  count(*)::BIGINT AS row_count,
  count_if({RM} = 1 AND {PN} >= 1)::BIGINT AS raw_requests,
  count_if({RM} = 1 AND {PN} >= 2)::BIGINT AS valid_requests,
  count_if({RM} = 1 AND {PN} = 3)::BIGINT AS ad_requests,
  count_if({RM} = 2 AND {EFF} = 1)::BIGINT AS impressions,
  count_if({RM} = 3 AND {EFF} = 1)::BIGINT AS clicks,
  count_if({EFF} = 1 AND {BILL} = 1 AND {BID} = 1)::BIGINT AS bids,
  count_if({PAID} AND {ORD} <> 0)::BIGINT AS wins,
  sum(CASE WHEN {PAID} THEN coalesce(winprice, 0) ELSE 0 END) / 1000.0 AS spend,
  sum(CASE WHEN {PAID} THEN coalesce(adpayment, 0) ELSE 0 END) / 1000.0 AS cost"""

RATIOS = """
  CASE WHEN bids = 0 THEN NULL ELSE wins / bids END AS win_rate,
  CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr"""


def app_dictionary(keep_trailing: bool) -> str:
    """Last-wins app dictionary from the view ``app_dict_lines`` in its scan order."""
    line = "line" if keep_trailing else "regexp_replace(line, '\\s+$', '')"
    return f"""(SELECT f[5] AS appid, arg_max(f[2], row_no) AS appname
  FROM (SELECT regexp_split_to_array({line}, '\\s') AS f, row_number() OVER () AS row_no
        FROM app_dict_lines)
  WHERE len(f) >= 5 GROUP BY f[5])"""

_SPREAD_MASKS = [(16, 281470681808895), (8, 71777214294589695), (4, 1085102592571150095),
                 (2, 3689348814741910323), (1, 6148914691236517205)]
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def with_geohash(source: str, lon: str, lat: str, cond: str = "TRUE") -> str:
    """Wrap ``source`` (a FROM item) so that it gains a 6-character ``geohash`` column
    (NULL where ``cond`` fails), computed with integer bit interleaving."""
    q = (f"(SELECT *, least(greatest(floor(({lon} + 180.0) / 360.0 * 32768), 0), 32767)::BIGINT AS gx,"
         f" least(greatest(floor(({lat} + 90.0) / 180.0 * 32768), 0), 32767)::BIGINT AS gy"
         f" FROM {source})")
    for shift, mask in _SPREAD_MASKS:
        q = (f"(SELECT * REPLACE (((gx | (gx << {shift})) & {mask}) AS gx,"
             f" ((gy | (gy << {shift})) & {mask}) AS gy) FROM {q})")
    chars = " || ".join(f"substr('{GEOHASH_ALPHABET}', (((gh >> {25 - 5 * i}) & 31) + 1)::INT, 1)"
                        for i in range(6))
    q = f"(SELECT *, ((gx << 1) | gy) AS gh FROM {q})"
    return f"(SELECT * EXCLUDE (gx, gy, gh), CASE WHEN {cond} THEN {chars} END AS geohash FROM {q})"


LOG_POINT = ("(SELECT *, coalesce(try_cast(lat AS DOUBLE), 0) AS point_lon,"
             " coalesce(try_cast(long AS DOUBLE), 0) AS point_lat FROM ad_log)")
IN_BOUNDS = "(point_lon BETWEEN 73 AND 136 AND point_lat BETWEEN 3 AND 53)"
LOG_CELLS = with_geohash(f"(SELECT *, {IN_BOUNDS} AS in_bounds FROM {LOG_POINT})",
                         "point_lon", "point_lat", "in_bounds")

STOPWORDS = "(SELECT list(DISTINCT line) AS words FROM stopword_lines)"
KEPT_WORDS = ("list_filter(coalesce(string_split(keywords, '|'), []),"
              " lambda w: length(w) BETWEEN 3 AND 8 AND NOT list_contains(sw.words, w))")
