-- blocks: intake
SELECT 'stream' AS source, partition, "offset" AS position, repository_url AS raw,
  CASE WHEN repository_url IS NULL THEN 'null_value' ELSE 'empty_key' END AS reason
FROM queue_keyed WHERE repository_url IS NULL OR repo_key = ''
