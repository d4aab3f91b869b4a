-- blocks: snapshot, line_model
numbered AS (
  SELECT repository_url, path, row_number() OVER in_file AS pos, line,
    lead(line, 1) OVER in_file AS second, lead(line, 2) OVER in_file AS third, lead(line, 3) OVER in_file AS fourth
  FROM line_table WHERE line_class = 'code'
  WINDOW in_file AS (PARTITION BY repository_url, path ORDER BY line_no)
),
repeats AS (
  SELECT repository_url, path, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY repository_url, line, second, third, fourth ORDER BY path, pos) AS occurrence
    FROM numbered WHERE fourth IS NOT NULL
  ) o WHERE occurrence > 1
),
covered AS (
  SELECT DISTINCT repository_url, path, unnest([pos, pos + 1, pos + 2, pos + 3]) AS pos FROM repeats
),
sums AS (
  SELECT repository_url, count(*) AS n FROM covered GROUP BY repository_url
)
SELECT r.repository_url, coalesce(d.n_code, 0)::BIGINT AS n_code_lines, coalesce(s.n, 0)::BIGINT AS n_repeated,
  CASE WHEN d.n_code > 0 THEN coalesce(s.n, 0) * 100.0 / d.n_code END AS block_duplication
FROM repos r
LEFT JOIN distinct_code d ON r.repository_url = d.repository_url
LEFT JOIN sums s ON r.repository_url = s.repository_url
