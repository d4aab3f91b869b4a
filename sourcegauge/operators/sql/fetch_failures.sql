-- blocks: snapshot
SELECT s.repository_url, s.fetch_id, s.fetched_at, s.fetch_error,
  EXISTS (SELECT 1 FROM repo_files o WHERE o.repository_url = s.repository_url AND o.fetch_id <> s.fetch_id AND o.path IS NOT NULL) AS earlier_ok
FROM snapshot s WHERE s.path IS NULL AND s.fetch_error IS NOT NULL
