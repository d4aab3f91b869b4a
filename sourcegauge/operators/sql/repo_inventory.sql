-- blocks: snapshot
SELECT s.repository_url, max(s.fetch_id) AS fetch_id, max(s.fetched_at) AS fetched_at,
  count(s.path) AS n_files, coalesce(sum(octet_length(s.content)) FILTER (WHERE s.path IS NOT NULL), 0)::BIGINT AS total_bytes,
  count(*) FILTER (WHERE suffix(lower(s.path), '.py')) AS n_python_files,
  coalesce(sum(octet_length(s.content)) FILTER (WHERE suffix(lower(s.path), '.py')), 0)::BIGINT AS python_bytes,
  count(*) FILTER (WHERE suffix(lower(s.path), '.py') AND octet_length(s.content) = 0) AS n_empty_python_files,
  (SELECT count(DISTINCT f.fetch_id) FROM repo_files f WHERE f.repository_url = s.repository_url) AS n_fetches
FROM snapshot s GROUP BY s.repository_url
