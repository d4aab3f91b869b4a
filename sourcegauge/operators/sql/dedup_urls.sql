-- blocks: intake
SELECT repo_key, repository_url, seq FROM dedup
