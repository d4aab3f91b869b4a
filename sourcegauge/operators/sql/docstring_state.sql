-- blocks: snapshot, line_model
SELECT repository_url, path, line_no::INTEGER AS line_no, is_fence, in_docstring FROM state
