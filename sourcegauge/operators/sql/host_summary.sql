-- blocks: snapshot, line_model
hosted AS (
  SELECT r.*, coalesce(t.python_files, 0) AS python_files,
    lower(CASE WHEN regexp_matches(trim(r.repository_url), '^[A-Za-z][A-Za-z0-9+.-]*://')
               THEN regexp_extract(trim(r.repository_url), '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/]*@)?([^/:?#]+)', 1)
               ELSE regexp_extract(trim(r.repository_url), '^[^@/:]+@([^/:]+):', 1) END) AS host
  FROM report r LEFT JOIN repo_totals t ON r.repository_url = t.repository_url
)
SELECT host, count(*) AS n_repos, count(*) FILTER (WHERE fetch_error IS NOT NULL) AS n_failed,
  sum(python_files)::BIGINT AS n_python_files, sum(numberOfLines)::BIGINT AS total_lines_of_code,
  avg(nestingFactor) AS mean_nesting_factor, avg(codeDuplication) AS mean_code_duplication,
  avg(averageParameters) AS mean_average_parameters, avg(averageVariables) AS mean_average_variables
FROM hosted GROUP BY host
