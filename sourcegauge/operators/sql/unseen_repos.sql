-- blocks: intake
SELECT repo_key, repository_url, seq FROM dedup WHERE repo_key NOT IN (SELECT repo_key FROM stored_keys)
