-- blocks: snapshot, line_model
SELECT r.repository_url, coalesce(l.libraries, []::VARCHAR[]) AS libraries
FROM repos r LEFT JOIN libs l ON r.repository_url = l.repository_url
