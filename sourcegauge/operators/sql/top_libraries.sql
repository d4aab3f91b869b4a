-- blocks: snapshot, line_model
SELECT row_number() OVER (ORDER BY n_repos DESC, token)::INTEGER AS rank, token, n_repos, n_files FROM (
  SELECT token, count(DISTINCT repository_url) AS n_repos, count(DISTINCT (repository_url, path)) AS n_files
  FROM line_table WHERE token IS NOT NULL GROUP BY token) u
ORDER BY n_repos DESC, token LIMIT 100
