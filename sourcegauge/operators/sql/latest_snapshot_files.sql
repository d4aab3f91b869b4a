-- blocks: snapshot
SELECT fetch_id, repository_url, fetched_at, path, content, fetch_error FROM snapshot
