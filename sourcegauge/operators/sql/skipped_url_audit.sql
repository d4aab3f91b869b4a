-- blocks: intake
SELECT l.seq, l.repository_url, l.repo_key,
  CASE WHEN l.repo_key = '' THEN 'empty_key'
       WHEN l.repo_key IN (SELECT repo_key FROM stored_keys) THEN 'done'
       WHEN l.seq = d.seq THEN 'new' ELSE 'duplicate' END AS outcome,
  d.seq AS winner_seq
FROM listed l LEFT JOIN dedup d ON l.repo_key = d.repo_key AND l.repo_key <> ''
