-- blocks: snapshot, line_model, intake
SELECT d.repo_key, d.repository_url,
  coalesce(r.numberOfLines, 0)::BIGINT AS numberOfLines, coalesce(r.libraries, '[]') AS libraries,
  coalesce(r.nestingFactor, 0.0) AS nestingFactor, r.codeDuplication,
  coalesce(r.averageParameters, 0.0) AS averageParameters, coalesce(r.averageVariables, 0.0) AS averageVariables,
  coalesce(r.malformed_import_lines, 0)::BIGINT AS malformed_import_lines, r.fetch_error
FROM dedup d LEFT JOIN report r ON d.repository_url = r.repository_url
WHERE d.repo_key NOT IN (SELECT repo_key FROM stored_keys)
