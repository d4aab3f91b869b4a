-- blocks: snapshot, line_model
SELECT repository_url, path, line_no::INTEGER AS line_no, n_assign::INTEGER AS n_assign FROM line_table
