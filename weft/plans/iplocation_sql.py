"""Expected-result SQL (DuckDB dialect) stating what the IP-location jobs return."""

_PARSED = r"""
WITH r AS (
  SELECT TRY_CAST(f[3] AS BIGINT) AS start_num, TRY_CAST(f[4] AS BIGINT) AS end_num, f[7] AS province
  FROM (SELECT string_split(line, '|') AS f FROM ip_rules)
  WHERE len(f) >= 7 AND regexp_full_match(f[3], '[0-9]{1,18}') AND regexp_full_match(f[4], '[0-9]{1,18}')
    AND TRY_CAST(f[3] AS BIGINT) <= TRY_CAST(f[4] AS BIGINT)
),
p AS (
  SELECT row_number() OVER () AS rid, ip,
         list_reduce(list_transform(string_split(regexp_replace(ip, '\.+$', ''), '.'),
                                    lambda x: CAST(x AS HUGEINT)),
                     lambda acc, x: ((acc << 8) | x) & CAST(18446744073709551615 AS HUGEINT)) AS u
  FROM (SELECT string_split(line, '|') AS f FROM access_log)
       CROSS JOIN LATERAL (SELECT f[2] AS ip)
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]{1,18}(\.[0-9]{1,18})*\.*')
),
a AS (
  SELECT rid, ip, CAST(CASE WHEN u >= CAST(9223372036854775808 AS HUGEINT)
                            THEN u - CAST(18446744073709551616 AS HUGEINT) ELSE u END AS BIGINT) AS ip_num
  FROM p
),
m AS (
  SELECT a.rid, a.ip, a.ip_num, r.start_num, r.end_num, r.province,
         row_number() OVER (PARTITION BY a.rid ORDER BY r.start_num DESC, r.end_num, r.province) AS rn
  FROM a LEFT JOIN r ON a.ip_num BETWEEN r.start_num AND r.end_num
),
loc AS (SELECT rid, ip, ip_num, start_num, coalesce(province, '未知') AS province FROM m WHERE rn = 1)
"""

RULES_SQL = _PARSED + "SELECT start_num, end_num, province FROM r"

ACCESS_IPS_SQL = _PARSED + "SELECT ip, ip_num FROM a"

LOCATED_SQL = _PARSED + "SELECT ip, ip_num, province FROM loc"

PROVINCE_HITS_SQL = _PARSED + "SELECT province, count(*) AS counts FROM loc GROUP BY province"

RANGE_JOIN_HITS_SQL = _PARSED + """
SELECT r.province, count(*) AS counts
FROM a JOIN r ON a.ip_num BETWEEN r.start_num AND r.end_num GROUP BY r.province"""

UNKNOWN_TOP_SQL = _PARSED + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip_num) AS INTEGER) AS pos, ip_num, hits
FROM (SELECT ip_num, count(*) AS hits FROM loc WHERE start_num IS NULL GROUP BY ip_num)
QUALIFY pos <= 100"""

DISTINCT_IPS_SQL = _PARSED + """
SELECT province, count(DISTINCT ip_num) AS ips, count(*) AS hits FROM loc GROUP BY province"""

RULE_OVERLAPS_SQL = _PARSED + """, d AS (SELECT DISTINCT start_num, end_num, province FROM r)
SELECT x.start_num AS start_a, x.end_num AS end_a, x.province AS province_a,
       y.start_num AS start_b, y.end_num AS end_b, y.province AS province_b
FROM d x JOIN d y
  ON x.start_num <= y.end_num AND y.start_num <= x.end_num
 AND (x.start_num, x.end_num, x.province) < (y.start_num, y.end_num, y.province)"""

COALESCED_SQL = _PARSED + """, d AS (SELECT DISTINCT start_num, end_num, province FROM r),
o AS (
  SELECT *, max(end_num) OVER (PARTITION BY province ORDER BY start_num, end_num
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM d
),
g AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_num > prev_end + 1 THEN 1 ELSE 0 END)
            OVER (PARTITION BY province ORDER BY start_num, end_num) AS run
  FROM o
)
SELECT province, min(start_num) AS start_num, max(end_num) AS end_num, count(*) AS rules
FROM g GROUP BY province, run"""

RANGE_JOIN_ROWS_SQL = _PARSED + """
SELECT a.ip, a.ip_num, r.start_num, r.end_num, r.province
FROM a JOIN r ON a.ip_num BETWEEN r.start_num AND r.end_num"""

GAP_HITS_SQL = _PARSED + """, e AS (
  SELECT start_num, coalesce(max(end_num) OVER (
           ORDER BY start_num, end_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS seen
  FROM (SELECT start_num, end_num FROM r UNION ALL SELECT 4294967296, 4294967296)
),
g AS (
  SELECT seen + 1 AS gap_start, least(start_num, 4294967296) - 1 AS gap_end
  FROM e WHERE start_num > seen + 1 AND seen < 4294967295
)
SELECT gap_start, gap_end, count(a.ip_num) AS hits, count(DISTINCT a.ip_num) AS ips
FROM g LEFT JOIN a ON a.ip_num BETWEEN gap_start AND gap_end GROUP BY ALL"""

SESSIONS_SQL = _PARSED + """, t AS (
  SELECT f[2] AS ip, try_strptime(f[1][1:14], '%Y%m%d%H%M%S') + to_microseconds(TRY_CAST(f[1][15:20] AS BIGINT)) AS moment
  FROM (SELECT string_split(line, '|') AS f FROM access_log) WHERE regexp_full_match(f[1], '[0-9]{23}')
),
q AS (SELECT ip_num, moment FROM t JOIN (SELECT DISTINCT ip, ip_num FROM a) USING (ip) WHERE moment IS NOT NULL),
s AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY ip_num ORDER BY moment) <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS opens FROM q
),
n AS (SELECT *, sum(opens) OVER (PARTITION BY ip_num ORDER BY moment RANGE UNBOUNDED PRECEDING) AS session FROM s)
SELECT ip_num, min(moment) AS session_start, max(moment) AS session_end, count(*) AS hits FROM n GROUP BY ip_num, session"""


_TIMED = """, t AS (
  SELECT f[2] AS ip, f[3] AS host, f[4] AS path, len(f) AS n,
         try_strptime(f[1][1:14], '%Y%m%d%H%M%S') + to_microseconds(TRY_CAST(f[1][15:20] AS BIGINT)) AS moment
  FROM (SELECT string_split(line, '|') AS f FROM access_log) WHERE regexp_full_match(f[1], '[0-9]{23}')
)"""

PAGE_FLOW_SQL = _PARSED + _TIMED + """,
q AS (SELECT ip_num, moment, path, row_number() OVER (PARTITION BY ip_num ORDER BY moment, path) AS i
      FROM t JOIN (SELECT DISTINCT ip, ip_num FROM a) USING (ip) WHERE moment IS NOT NULL AND n >= 4),
moved AS (SELECT x.path AS from_path, y.path AS to_path, y.moment - x.moment > INTERVAL 30 MINUTE AS apart
      FROM q x FULL JOIN q y ON x.ip_num = y.ip_num AND x.i + 1 = y.i)
SELECT from_path, to_path, count(*) AS moves FROM (
  SELECT from_path, to_path FROM moved WHERE apart IS NOT TRUE
  UNION ALL SELECT from_path, NULL FROM moved WHERE apart UNION ALL SELECT NULL, to_path FROM moved WHERE apart) GROUP BY ALL"""

TRAFFIC_ROLLUP_SQL = _PARSED + _TIMED + """,
q AS (SELECT CAST(moment AS DATE) AS day, province, host, ip_num
      FROM t JOIN (SELECT DISTINCT ip, ip_num, province FROM loc) USING (ip) WHERE moment IS NOT NULL AND n >= 3)
SELECT day, province, host, count(*) AS hits, count(DISTINCT ip_num) AS ips FROM q GROUP BY CUBE (day, province, host)"""

BUSY_VISITORS_SQL = _PARSED + _TIMED + """,
q AS (SELECT ip_num, CAST(floor(epoch(moment) / 300) AS BIGINT) AS slot
      FROM t JOIN (SELECT DISTINCT ip, ip_num FROM a) USING (ip) WHERE moment IS NOT NULL)
SELECT make_timestamp((slot - k) * 300000000) AS window_start, ip_num, count(*) AS hits
FROM q CROSS JOIN range(12) x(k) GROUP BY ALL HAVING count(*) >= 3"""

PUBLISHED_RULES_SQL = _PARSED + """,
b AS (SELECT start_num AS x FROM r UNION SELECT end_num + 1 FROM r),
c AS (SELECT x AS lo, lead(x) OVER (ORDER BY x) - 1 AS hi FROM b),
w AS (SELECT lo, hi, first(province ORDER BY start_num DESC, end_num, province) AS province
      FROM c JOIN r ON lo BETWEEN start_num AND end_num GROUP BY lo, hi),
g AS (SELECT *, CASE WHEN lag(hi) OVER o + 1 = lo AND lag(province) OVER o = province THEN 0 ELSE 1 END AS opens
      FROM w WINDOW o AS (ORDER BY lo)),
n AS (SELECT *, sum(opens) OVER (ORDER BY lo) AS run FROM g)
SELECT min(lo) AS start_num, max(hi) AS end_num, any_value(province) AS province FROM n GROUP BY run"""
