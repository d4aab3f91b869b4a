-- blocks: snapshot, line_model, intake
cur AS (
  SELECT s.repository_url, max(s.fetched_at) AS fetched_at,
         regexp_extract(regexp_replace(s.repository_url, '/+$', ''), '[^/]*$') AS repo_key
  FROM snapshot s GROUP BY s.repository_url
),
due AS (
  SELECT c.repo_key, min(c.repository_url) AS repository_url FROM cur c LEFT JOIN merged m ON c.repo_key = m.repo_key
  WHERE c.repo_key <> '' AND (m.repo_key IS NULL OR c.fetched_at > m.shipped_at) GROUP BY c.repo_key
)
SELECT d.repo_key, r.* FROM due d JOIN report r ON d.repository_url = r.repository_url
