-- blocks: snapshot, line_model, intake
new_keyed AS (
  SELECT * FROM (
    SELECT *, regexp_extract(regexp_replace(repository_url, '/+$', ''), '[^/]*$') AS repo_key,
      row_number() OVER (PARTITION BY regexp_extract(regexp_replace(repository_url, '/+$', ''), '[^/]*$') ORDER BY repository_url) AS rn
    FROM report) r WHERE rn = 1 AND repo_key <> ''
)
SELECT m.repo_key, m.repository_url AS legacy_url, n.repository_url AS new_url,
  (n.numberOfLines - m.numberOfLines)::BIGINT AS lines_delta, n.libraries = m.libraries AS libraries_equal,
  n.nestingFactor - m.nestingFactor AS nesting_delta, n.codeDuplication - m.codeDuplication AS duplication_delta,
  n.averageParameters - m.averageParameters AS params_delta, n.averageVariables - m.averageVariables AS variables_delta
FROM merged m JOIN new_keyed n ON m.repo_key = n.repo_key
