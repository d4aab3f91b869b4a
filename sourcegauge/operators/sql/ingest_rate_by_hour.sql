-- blocks: intake
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
  time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
  count(*) AS n_records, count(*) FILTER (WHERE value IS NULL) AS n_null, count(DISTINCT value) AS n_urls
FROM queue GROUP BY 1
