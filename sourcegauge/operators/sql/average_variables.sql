-- blocks: snapshot, line_model
SELECT r.repository_url, coalesce(t.physical_lines, 0)::BIGINT AS n_lines, r.averageVariables AS average_variables
FROM report r LEFT JOIN repo_totals t ON r.repository_url = t.repository_url
