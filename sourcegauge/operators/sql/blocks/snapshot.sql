-- Current snapshot: per repository the fetch with the latest fetched_at (then the
-- larger fetch_id), each (fetch_id, path) once.
fetches AS (
  SELECT DISTINCT repository_url, fetch_id, fetched_at FROM repo_files
),
current_fetch AS (
  SELECT repository_url, fetch_id FROM (
    SELECT repository_url, fetch_id,
           row_number() OVER (PARTITION BY repository_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM fetches
  ) ranked WHERE rn = 1
),
snapshot AS (
  SELECT DISTINCT ON (r.fetch_id, r.path) r.*
  FROM repo_files r JOIN current_fetch c ON r.fetch_id = c.fetch_id AND r.repository_url = c.repository_url
),
repos AS (
  SELECT repository_url, max(fetch_error) AS fetch_error FROM snapshot GROUP BY repository_url
),
py AS (
  SELECT repository_url, path, content FROM snapshot WHERE path IS NOT NULL AND suffix(lower(path), '.py')
)
