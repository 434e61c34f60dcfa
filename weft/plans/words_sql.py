"""Expected-result SQL (DuckDB dialect) stating what the word jobs return."""

_TOKENS = r"""
WITH l AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM corpus_lines
),
t AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM l
),
w AS (SELECT file_name, line_no, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS word FROM t),
c AS (SELECT word, count(*) AS counts FROM w GROUP BY word)
"""

TOKENS_SQL = _TOKENS + "SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, word FROM w"

WORD_COUNTS_SQL = _TOKENS + "SELECT word, counts FROM c"

TOP_WORDS_SQL = _TOKENS + """
SELECT CAST(row_number() OVER (ORDER BY counts DESC, word) AS INTEGER) AS pos, word, counts
FROM c QUALIFY pos <= 100"""

TOKEN_SUMMARY_SQL = _TOKENS + """
SELECT (SELECT count(DISTINCT file_name) FROM l) AS files,
       (SELECT count(*) FROM l) AS lines,
       (SELECT count(*) FROM w) AS tokens,
       (SELECT count(*) FROM c) AS distinct_words,
       (SELECT count(*) FROM w WHERE word = '') AS empty_tokens"""

FILE_INDEX_SQL = _TOKENS + """, i AS (SELECT file_name, word, count(*) AS counts FROM w GROUP BY ALL)
SELECT file_name, word, counts, count(*) OVER (PARTITION BY word) AS files,
       counts * ln(((SELECT count(DISTINCT file_name) FROM l) + 1) / (files + 1)) AS weight
FROM i"""
