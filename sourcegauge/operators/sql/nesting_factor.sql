-- blocks: snapshot, line_model
SELECT repository_url, nestingFactor AS nesting_factor FROM report
