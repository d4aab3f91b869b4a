-- blocks: snapshot, line_model
SELECT t.repository_url, t.path, t.line_no::INTEGER AS line_no, t.line, t.line_class, t.in_docstring, t.indent::INTEGER AS indent,
  t.token, t.malformed, t.param_count::INTEGER AS param_count, t.n_assign::INTEGER AS n_assign, t.is_loop,
  coalesce(l.counted, false) AS counted
FROM line_table t LEFT JOIN loops l ON t.repository_url = l.repository_url AND t.path = l.path AND t.line_no = l.line_no
