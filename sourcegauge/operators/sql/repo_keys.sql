-- blocks: intake
SELECT seq, repository_url, repo_key FROM listed
