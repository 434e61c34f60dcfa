"""Expected-result SQL (DuckDB dialect) stating what the people jobs return."""

PEOPLE_SQL = "SELECT id, name, age, fv, nation FROM people"

SORTED_SQL = """
SELECT id, name, age, fv, nation,
       row_number() OVER (ORDER BY fv DESC NULLS LAST, age ASC NULLS LAST, id) AS pos
FROM people"""

TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fv DESC NULLS LAST, age ASC NULLS LAST, id) AS INTEGER) AS pos,
       id, name, age, fv
FROM people QUALIFY pos <= 10"""

LEFT_JOIN_SQL = """
SELECT p.id, p.name, p.nation, n.name AS nation_name
FROM people p LEFT JOIN nation_names n ON p.nation = n.code"""

INNER_JOIN_SQL = """
SELECT p.id, p.name, n.name AS nation_name FROM people p JOIN nation_names n ON p.nation = n.code"""

AGE_AT_MOST_SQL = "SELECT id, name, age, fv, nation FROM people WHERE age <= 13"

CHILDREN_SQL = "SELECT id, name, CAST(age * 10 AS INTEGER) AS age FROM people WHERE age <= 13"

ALL_IDS_SQL = "SELECT id, name, age FROM people"

_JSON_PEOPLE = """
WITH o AS (
  SELECT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM people_json
  WHERE json_valid(trim(line, ' ' || chr(9) || chr(13) || chr(10)))
    AND json_type(trim(line, ' ' || chr(9) || chr(13) || chr(10))) = 'OBJECT'
),
j AS (
  SELECT
    CASE WHEN json_type(t, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.id') AS BIGINT)
         WHEN json_type(t, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.id'), '-?[0-9]{1,18}')
         THEN CAST(json_extract_string(t, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(t, '$.name') <> 'NULL' THEN json_extract_string(t, '$.name') END AS name,
    CASE WHEN json_type(t, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
         THEN CAST(trunc(TRY_CAST(trim(json_extract_string(t, '$.age')) AS DOUBLE)) AS BIGINT) END AS age,
    CASE WHEN json_type(t, '$.nation') <> 'NULL' THEN json_extract_string(t, '$.nation') END AS nation
  FROM o
)
"""

JSON_PEOPLE_SQL = _JSON_PEOPLE + "SELECT id, name, age, nation FROM j"

JSON_PEOPLE_AGE_SQL = _JSON_PEOPLE + "SELECT id, name, age, nation FROM j WHERE age <= 500"

JSON_MERGE_JOIN_SQL = _JSON_PEOPLE + """
SELECT p.id, p.name, p.age, j.age AS json_age FROM people p JOIN j ON p.id = j.id"""

RECONCILED_SQL = _JSON_PEOPLE + """
SELECT coalesce(p.id, j.id) AS id,
       CASE WHEN count(j.id) = 0 THEN 'missing' WHEN count(p.id) = 0 THEN 'extra'
            WHEN bool_or((p.name, p.age, p.nation) IS NOT DISTINCT FROM (j.name, j.age, j.nation)) THEN 'same'
            ELSE 'changed' END AS status,
       count(j.id) AS export_lines
FROM people p FULL JOIN (SELECT * FROM j WHERE id IS NOT NULL) j ON p.id = j.id GROUP BY 1"""
