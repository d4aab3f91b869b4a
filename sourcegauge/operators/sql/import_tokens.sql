-- blocks: snapshot, line_model
SELECT t.repository_url, t.path, t.line_no::INTEGER AS line_no, t.token, t.malformed
FROM line_table t JOIN featured f ON t.repository_url = f.repository_url AND t.path = f.path AND t.line_no = f.line_no
WHERE f.is_import
