-- blocks: snapshot, line_model
SELECT repository_url, path, nesting::BIGINT AS nesting FROM nest_per_file
