-- blocks: snapshot, line_model
SELECT repository_url, path, line_no::INTEGER AS line_no, indent::INTEGER AS indent, stripped, trimmed FROM classed
