-- blocks: snapshot
SELECT repository_url, path, content FROM py
