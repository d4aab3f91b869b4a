-- blocks: snapshot, line_model
SELECT repository_url, path, line_no::INTEGER AS line_no, param_count::INTEGER AS param_count FROM line_table WHERE starts_with(line, 'def')
