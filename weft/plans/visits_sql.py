"""Expected-result SQL (DuckDB dialect) stating what the visit jobs return.

Each constant is the visit log query a job must agree with; tests run them
over the same tables registered as views.
"""

_VISITS = r"""
WITH v AS (
  SELECT DISTINCT ON (visit_id) visit_id, logged_at,
         regexp_extract(line, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([^./:?#]*)', 2) AS subject,
         regexp_extract(line, '([^/]*)$', 1) AS teacher
  FROM visit_log
  WHERE regexp_matches(line, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([^./:?#]*)')
),
c AS (SELECT subject, teacher, count(*) AS counts FROM v GROUP BY subject, teacher),
r AS (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher) AS sub_rk FROM c)
"""

VISITS_TYPED_SQL = _VISITS + "SELECT visit_id, logged_at, subject, teacher FROM v"

PAIR_COUNTS_SQL = _VISITS + "SELECT subject, teacher, counts FROM c"

SUBJECT_COUNTS_SQL = _VISITS + "SELECT subject, count(*) AS counts FROM v GROUP BY subject"

DISTINCT_SUBJECTS_SQL = _VISITS + "SELECT DISTINCT subject FROM v"

LISTED_SUBJECT_VISITS_SQL = _VISITS + """
SELECT visit_id, subject, teacher FROM v WHERE subject IN ('bigdata', 'javaee', 'php')"""

RANK_IN_SUBJECT_SQL = _VISITS + """
SELECT subject, teacher, counts, CAST(sub_rk AS INTEGER) AS sub_rk FROM r"""

TOP_PER_SUBJECT_SQL = _VISITS + """
SELECT subject, teacher, counts, CAST(sub_rk AS INTEGER) AS sub_rk FROM r WHERE sub_rk <= 10"""

RANKING_REPORT_SQL = _VISITS + """
SELECT subject, teacher, counts, CAST(sub_rk AS INTEGER) AS sub_rk,
       CAST(dense_rank() OVER (ORDER BY counts DESC) AS INTEGER) AS g_rk
FROM r WHERE sub_rk <= 10"""

GLOBAL_RANK_THEN_CUT_SQL = _VISITS + """
SELECT subject, teacher, counts, CAST(sub_rk AS INTEGER) AS sub_rk, CAST(g_rk AS INTEGER) AS g_rk
FROM (SELECT *, rank() OVER (ORDER BY counts DESC) AS g_rk FROM r) WHERE sub_rk <= 10"""

CUT_THEN_ROW_NUMBER_SQL = _VISITS + """
SELECT subject, teacher, counts, CAST(sub_rk AS INTEGER) AS sub_rk,
       CAST(row_number() OVER (ORDER BY counts DESC, subject, teacher) AS INTEGER) AS g_rk
FROM r WHERE sub_rk <= 10"""

TEACHER_COUNTS_SQL = _VISITS + "SELECT teacher, count(*) AS counts FROM v GROUP BY teacher"

TOP_TEACHERS_SQL = _VISITS + """
SELECT CAST(row_number() OVER (ORDER BY counts DESC, teacher) AS INTEGER) AS pos, teacher, counts
FROM (SELECT teacher, count(*) AS counts FROM v GROUP BY teacher)
QUALIFY pos <= 10"""

LISTED_TOP_SQL = _VISITS + """
SELECT subject, teacher, counts, CAST(sub_rk AS INTEGER) AS sub_rk
FROM r WHERE sub_rk <= 3 AND subject IN ('bigdata', 'javaee', 'php')"""

DAILY_RANKING_SQL = _VISITS + """, d AS (
  SELECT CAST(logged_at AS DATE) AS day, subject, teacher, count(*) AS counts FROM v GROUP BY ALL
),
k AS (SELECT *, row_number() OVER (PARTITION BY day, subject ORDER BY counts DESC, teacher) AS sub_rk FROM d)
SELECT k.day, k.subject, k.teacher, k.counts, k.sub_rk, b.sub_rk AS previous_rk, b.sub_rk - k.sub_rk AS moved
FROM k LEFT JOIN k b ON b.day + 1 = k.day AND b.subject = k.subject AND b.teacher = k.teacher
WHERE k.sub_rk <= 10"""
