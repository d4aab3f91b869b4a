-- blocks: snapshot, line_model
SELECT r.repository_url, coalesce(t.python_files, 0)::BIGINT AS python_files,
  coalesce(t.physical_lines, 0)::BIGINT AS physical_lines, coalesce(t.fence, 0)::BIGINT AS fence,
  coalesce(t.comment, 0)::BIGINT AS comment, coalesce(t.docstring, 0)::BIGINT AS docstring,
  coalesce(t.blank, 0)::BIGINT AS blank, coalesce(t.code_lines, 0)::BIGINT AS code
FROM repos r LEFT JOIN repo_totals t ON r.repository_url = t.repository_url
