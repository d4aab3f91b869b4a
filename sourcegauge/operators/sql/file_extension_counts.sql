-- blocks: snapshot
SELECT CASE WHEN position('.' IN substr(name, 2)) > 0 THEN lower(regexp_extract(name, '[^.]*$')) ELSE '' END AS extension,
  count(*) AS n_files, count(DISTINCT repository_url) AS n_repos, coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes
FROM (SELECT repository_url, content, regexp_extract(path, '[^/]*$') AS name FROM snapshot WHERE path IS NOT NULL) f
GROUP BY 1
