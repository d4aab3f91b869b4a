-- blocks: snapshot, line_model
SELECT token, count(DISTINCT repository_url) AS n_repos, count(DISTINCT (repository_url, path)) AS n_files, count(*) AS n_lines
FROM line_table WHERE token IS NOT NULL GROUP BY token
