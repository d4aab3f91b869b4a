-- blocks: intake
SELECT repo_key, count(*) AS n_requests, min("timestamp") AS first_at, max("timestamp") AS last_at
FROM queue_keyed WHERE repository_url IS NOT NULL AND repo_key <> '' GROUP BY repo_key
