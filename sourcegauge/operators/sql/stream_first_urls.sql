-- blocks: intake
SELECT repo_key, arg_min(repository_url, ("timestamp", partition, "offset")) AS repository_url, min("timestamp") AS first_at
FROM queue_keyed WHERE repo_key <> '' GROUP BY repo_key
