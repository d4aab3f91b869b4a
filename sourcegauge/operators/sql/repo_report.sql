-- blocks: snapshot, line_model
SELECT * FROM report
