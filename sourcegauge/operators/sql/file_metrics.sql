-- blocks: snapshot, line_model
SELECT p.repository_url, p.path, p.physical_lines::BIGINT AS physical_lines, p.code_lines::BIGINT AS code_lines,
  n.nesting::BIGINT AS nesting, p.param_samples::BIGINT AS param_samples,
  CASE WHEN p.param_samples > 0 THEN p.param_sum / p.param_samples END AS params_mean,
  CASE WHEN p.physical_lines > 0 THEN p.assign_sum / p.physical_lines END AS assignments_mean,
  p.malformed_imports::BIGINT AS malformed_imports,
  (SELECT count(DISTINCT t.line) FROM line_table t WHERE t.repository_url = p.repository_url AND t.path = p.path AND t.line_class = 'code')::BIGINT AS distinct_code_lines
FROM per_file p JOIN nest_per_file n ON p.repository_url = n.repository_url AND p.path = n.path
