"""Expected-result SQL (DuckDB dialect) stating what the Kafka batch jobs return."""

LATE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM kafka_messages),
m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM r
)
SELECT topic, "partition", "offset", "timestamp",
       epoch_us(prev_max) - epoch_us("timestamp") AS lateness_us
FROM m WHERE "timestamp" < prev_max"""

LAG_SQL = """
WITH c AS (
  SELECT group_id, topic, "partition",
         arg_max(until_offset, (committed_at, until_offset)) AS committed
  FROM consumer_offsets GROUP BY group_id, topic, "partition"
),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM kafka_messages GROUP BY topic, "partition")
SELECT c.group_id, c.topic, c."partition", c.committed, e.end_offset, e.end_offset - c.committed AS lag
FROM c LEFT JOIN e USING (topic, "partition")"""

RESUMED_VALUES_SQL = """
WITH c AS (
  SELECT topic, "partition", arg_max(until_offset, (committed_at, until_offset)) AS start
  FROM consumer_offsets WHERE group_id = 'ingest-a' GROUP BY topic, "partition"
)
SELECT DISTINCT m.topic, m."partition", m."offset", m.value
FROM kafka_messages m LEFT JOIN c USING (topic, "partition")
WHERE c.start IS NULL OR m."offset" >= c.start"""

DISTINCT_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type, "key", value FROM kafka_messages"""

COMMIT_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset" AS o FROM kafka_messages),
c AS (SELECT *, lag(until_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, until_offset) AS lo
      FROM (SELECT DISTINCT * FROM consumer_offsets))
SELECT group_id, c.topic, c.partition, committed_at, until_offset, lo,
       count(o) FILTER (o < until_offset AND (lo IS NULL OR o >= lo)), count(o) FILTER (o >= until_offset AND o < lo)
FROM c LEFT JOIN r ON r.topic = c.topic AND r.partition = c.partition GROUP BY ALL"""

RETRY_TRACE_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset" AS o, epoch_us(timestamp) AS t, key FROM kafka_messages WHERE key IS NOT NULL)
SELECT a.partition, a.o, max({t: b.t, p: b.partition, o: b.o}).p, max({t: b.t, p: b.partition, o: b.o}).o, a.t - max(b.t)
FROM r a LEFT JOIN r b ON b.topic = 'wordlines' AND b.key = a.key AND b.t <= a.t
WHERE a.topic = 'wordlines-retry' GROUP BY a.partition, a.o, a.t"""
