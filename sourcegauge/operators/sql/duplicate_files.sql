-- blocks: snapshot
SELECT lower(sha256(content)) AS content_sha256, max(octet_length(content))::BIGINT AS size_bytes,
  count(DISTINCT repository_url) AS n_repos, count(*) AS n_files, list(DISTINCT repository_url ORDER BY repository_url) AS repos
FROM py WHERE octet_length(content) > 0 GROUP BY content HAVING count(DISTINCT repository_url) >= 2
