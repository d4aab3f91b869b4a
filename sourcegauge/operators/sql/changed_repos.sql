-- blocks: 
ranked AS (
  SELECT repository_url, fetch_id, row_number() OVER (PARTITION BY repository_url ORDER BY fetched_at DESC, fetch_id DESC) AS r
  FROM (SELECT DISTINCT repository_url, fetch_id, fetched_at FROM repo_files) f
),
pair AS (
  SELECT n.repository_url, n.fetch_id AS new_fetch_id, o.fetch_id AS old_fetch_id
  FROM ranked n JOIN ranked o ON n.repository_url = o.repository_url AND n.r = 1 AND o.r = 2
),
pyf AS (
  SELECT DISTINCT fetch_id, path, sha256(content) AS h FROM repo_files WHERE path IS NOT NULL AND suffix(lower(path), '.py')
),
diff AS (
  SELECT p.repository_url, p.new_fetch_id, p.old_fetch_id,
    (SELECT count(*) FROM pyf a WHERE a.fetch_id = p.new_fetch_id AND NOT EXISTS (SELECT 1 FROM pyf b WHERE b.fetch_id = p.old_fetch_id AND b.path = a.path)) AS n_added,
    (SELECT count(*) FROM pyf b WHERE b.fetch_id = p.old_fetch_id AND NOT EXISTS (SELECT 1 FROM pyf a WHERE a.fetch_id = p.new_fetch_id AND a.path = b.path)) AS n_removed,
    (SELECT count(*) FROM pyf a JOIN pyf b ON a.path = b.path WHERE a.fetch_id = p.new_fetch_id AND b.fetch_id = p.old_fetch_id AND a.h <> b.h) AS n_modified
  FROM pair p
)
SELECT repository_url, new_fetch_id, old_fetch_id, n_added::BIGINT AS n_added, n_removed::BIGINT AS n_removed, n_modified::BIGINT AS n_modified
FROM diff WHERE n_added + n_removed + n_modified > 0
