-- blocks: snapshot, line_model
SELECT line, count(DISTINCT repository_url) AS n_repos, count(*) AS n_occurrences
FROM line_table WHERE line_class = 'code' GROUP BY line HAVING count(DISTINCT repository_url) >= 2
