-- blocks: snapshot, line_model
SELECT (SELECT count(*) FROM report) AS n_repos,
  (SELECT count(*) FROM report WHERE fetch_error IS NOT NULL) AS n_failed,
  (SELECT count(*) FROM py) AS n_python_files,
  (SELECT count(*) FROM src_lines) AS n_lines,
  (SELECT coalesce(sum(numberOfLines), 0) FROM report)::BIGINT AS total_lines_of_code,
  (SELECT count(DISTINCT token) FROM line_table) AS n_tokens,
  (SELECT avg(nestingFactor) FROM report) AS mean_nesting_factor,
  (SELECT avg(codeDuplication) FROM report) AS mean_code_duplication,
  (SELECT avg(averageParameters) FROM report) AS mean_average_parameters,
  (SELECT avg(averageVariables) FROM report) AS mean_average_variables
