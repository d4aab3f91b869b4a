-- blocks: snapshot, line_model
SELECT repository_url, numberOfLines AS number_of_lines FROM report
