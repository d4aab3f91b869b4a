-- blocks: intake
SELECT repository_url, partition, "offset", "timestamp",
  row_number() OVER (ORDER BY "timestamp", partition, "offset") AS seq
FROM queue_decoded WHERE repository_url IS NOT NULL
