-- blocks: snapshot, line_model
SELECT a.token AS lib_a, b.token AS lib_b, count(*) AS n_repos
FROM (SELECT DISTINCT repository_url, token FROM line_table WHERE token IS NOT NULL) a
JOIN (SELECT DISTINCT repository_url, token FROM line_table WHERE token IS NOT NULL) b
  ON a.repository_url = b.repository_url AND a.token < b.token
GROUP BY 1, 2
