-- blocks: snapshot, line_model
SELECT r.repository_url, coalesce(d.n_code, 0)::BIGINT AS n_code_lines, coalesce(d.n_distinct, 0)::BIGINT AS n_distinct,
  r.codeDuplication AS code_duplication
FROM report r LEFT JOIN distinct_code d ON r.repository_url = d.repository_url
