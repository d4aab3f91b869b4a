-- blocks: intake
SELECT k.repo_key, d.repository_url AS winner_url, count(DISTINCT k.repository_url) AS n_urls, count(*) AS n_rows,
  list_sort(list_filter(list(DISTINCT k.repository_url), lambda u: u <> d.repository_url)) AS other_urls
FROM listed k JOIN dedup d ON k.repo_key = d.repo_key
WHERE k.repo_key <> '' GROUP BY k.repo_key, d.repository_url HAVING count(DISTINCT k.repository_url) >= 2
