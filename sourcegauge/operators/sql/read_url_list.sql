-- blocks: intake
SELECT repository_url, seq FROM listed
