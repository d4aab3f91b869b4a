-- blocks: intake
SELECT row_number() OVER (ORDER BY n_requests DESC, repo_key)::INTEGER AS rank, repo_key, n_requests, n_urls FROM (
  SELECT repo_key, count(*) AS n_requests, count(DISTINCT repository_url) AS n_urls
  FROM queue_keyed WHERE repository_url IS NOT NULL AND repo_key <> '' GROUP BY repo_key) k
ORDER BY n_requests DESC, repo_key LIMIT 50
