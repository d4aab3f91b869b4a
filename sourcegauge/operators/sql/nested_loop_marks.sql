-- blocks: snapshot, line_model
SELECT repository_url, path, line_no::INTEGER AS line_no, indent::INTEGER AS indent, anchor::INTEGER AS anchor, counted FROM loops
