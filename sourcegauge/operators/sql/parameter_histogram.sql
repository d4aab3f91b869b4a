-- blocks: snapshot, line_model
SELECT param_count::INTEGER AS param_count, count(*) AS n_signatures, count(DISTINCT repository_url) AS n_repos
FROM line_table WHERE param_count IS NOT NULL GROUP BY param_count
