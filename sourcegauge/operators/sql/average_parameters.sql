-- blocks: snapshot, line_model
SELECT r.repository_url, coalesce(t.param_samples, 0)::BIGINT AS n_samples, r.averageParameters AS average_parameters
FROM report r LEFT JOIN repo_totals t ON r.repository_url = t.repository_url
