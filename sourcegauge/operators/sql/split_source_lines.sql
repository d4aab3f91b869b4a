-- blocks: snapshot, line_model
SELECT repository_url, path, line_no::INTEGER AS line_no, line FROM src_lines
UNION ALL SELECT repository_url, path, NULL::INTEGER, NULL::VARCHAR FROM empty_files
