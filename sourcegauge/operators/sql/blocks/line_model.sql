-- Python files decoded as UTF-8 (invalid sequences replaced) and split into lines.
decoded AS (
  SELECT repository_url, path,
    {decode:content} AS txt
  FROM py
),
split AS (
  SELECT repository_url, path,
         CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
  FROM (SELECT repository_url, path, string_split_regex(txt, '\r\n|\r|\n') AS parts FROM decoded) s
),
src_lines AS (
  SELECT repository_url, path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split
),
empty_files AS (
  SELECT repository_url, path FROM split WHERE lines IS NULL OR len(lines) = 0
),
state AS (
  SELECT *,
    starts_with(line, '"""') AS is_fence,
    (sum(CASE WHEN starts_with(line, '"""') THEN 1 ELSE 0 END)
       OVER (PARTITION BY repository_url, path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) % 2 = 1
      AS in_docstring,
    regexp_replace(line, '^[\x00-\x20]+', '') AS stripped
  FROM src_lines
),
classed AS (
  SELECT *,
    CASE WHEN is_fence THEN 'fence'
         WHEN starts_with(line, '#') THEN 'comment'
         WHEN in_docstring THEN 'docstring'
         WHEN stripped = '' THEN 'blank'
         ELSE 'code' END AS line_class,
    strlen(line) - strlen(stripped) AS indent,
    regexp_replace(stripped, '[\x00-\x20]+$', '') AS trimmed
  FROM state
),
featured AS (
  SELECT *,
    line_class = 'code' AND (starts_with(trimmed, 'import') OR starts_with(trimmed, 'from')) AS is_import,
    string_split(regexp_replace(line, ' +$', ''), ' ') AS pieces,
    line_class = 'code' AND starts_with(trimmed, 'for') AS is_loop,
    regexp_extract(line, '^[^(]*\(([^)]*)\)', 1) AS inner_params,
    len(regexp_extract_all(line,
      '[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+[^\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]=[^\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+[\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+'))
      AS n_assign
  FROM classed
),
line_table AS (
  SELECT repository_url, path, line_no, line, line_class, in_docstring, indent, is_loop, n_assign,
    CASE WHEN is_import AND len(pieces) >= 2 AND regexp_matches(pieces[2], '[^\x00-\x20]') THEN pieces[2] END AS token,
    is_import AND len(pieces) < 2 AS malformed,
    CASE WHEN NOT starts_with(line, 'def') OR inner_params = '' THEN NULL
         WHEN regexp_replace(inner_params, ',+$', '') = '' THEN 0
         ELSE len(string_split(regexp_replace(inner_params, ',+$', ''), ',')) END AS param_count
  FROM featured
),
first_indented_loop AS (
  SELECT repository_url, path, arg_min(indent, line_no) AS anchor_indent, min(line_no) AS anchor_no
  FROM line_table WHERE is_loop AND indent > 0 GROUP BY repository_url, path
),
loops AS (
  SELECT l.repository_url, l.path, l.line_no, l.indent,
    CASE WHEN f.anchor_no IS NULL OR l.line_no <= f.anchor_no THEN NULL ELSE f.anchor_indent END AS anchor,
    f.anchor_no IS NULL OR l.line_no <= f.anchor_no OR l.indent > f.anchor_indent AS counted
  FROM line_table l LEFT JOIN first_indented_loop f ON l.repository_url = f.repository_url AND l.path = f.path
  WHERE l.is_loop
),
file_rows AS (
  SELECT repository_url, path FROM py
),
per_file AS (
  SELECT f.repository_url, f.path,
    count(t.line_no) AS physical_lines,
    count(*) FILTER (WHERE t.line_class = 'code') AS code_lines,
    coalesce(sum(t.n_assign), 0) AS assign_sum,
    count(t.param_count) AS param_samples,
    coalesce(sum(t.param_count), 0) AS param_sum,
    count(*) FILTER (WHERE t.malformed) AS malformed_imports,
    count(*) FILTER (WHERE t.line_class = 'fence') AS fence,
    count(*) FILTER (WHERE t.line_class = 'comment') AS comment,
    count(*) FILTER (WHERE t.line_class = 'docstring') AS docstring,
    count(*) FILTER (WHERE t.line_class = 'blank') AS blank
  FROM file_rows f LEFT JOIN line_table t ON f.repository_url = t.repository_url AND f.path = t.path
  GROUP BY f.repository_url, f.path
),
nest_per_file AS (
  SELECT f.repository_url, f.path, count(*) FILTER (WHERE l.counted) AS nesting
  FROM file_rows f LEFT JOIN loops l ON f.repository_url = l.repository_url AND f.path = l.path
  GROUP BY f.repository_url, f.path
),
distinct_code AS (
  SELECT repository_url, count(*) AS n_code, count(DISTINCT line) AS n_distinct
  FROM line_table WHERE line_class = 'code' GROUP BY repository_url
),
first_tokens AS (
  SELECT repository_url, token, path, line_no FROM (
    SELECT repository_url, token, path, line_no,
           row_number() OVER (PARTITION BY repository_url, token ORDER BY path, line_no) AS rn
    FROM line_table WHERE token IS NOT NULL
  ) t WHERE rn = 1
),
libs AS (
  SELECT repository_url, list(token ORDER BY path, line_no) AS libraries FROM first_tokens GROUP BY repository_url
),
repo_totals AS (
  SELECT repository_url, count(*) AS python_files, sum(physical_lines) AS physical_lines, sum(code_lines) AS code_lines,
         sum(assign_sum) AS assign_sum, sum(param_samples) AS param_samples, sum(param_sum) AS param_sum,
         sum(malformed_imports) AS malformed_imports, sum(fence) AS fence, sum(comment) AS comment,
         sum(docstring) AS docstring, sum(blank) AS blank
  FROM per_file GROUP BY repository_url
),
repo_nest AS (
  SELECT repository_url, avg(nesting) AS nesting_factor FROM nest_per_file GROUP BY repository_url
),
report AS (
  SELECT r.repository_url,
    coalesce(t.code_lines, 0)::BIGINT AS numberOfLines,
    '[' || array_to_string(coalesce(l.libraries, []::VARCHAR[]), ',') || ']' AS libraries,
    coalesce(n.nesting_factor, 0.0)::DOUBLE AS nestingFactor,
    CASE WHEN coalesce(d.n_code, 0) > 0 THEN (d.n_code - d.n_distinct) * 100.0 / d.n_code END AS codeDuplication,
    CASE WHEN coalesce(t.param_samples, 0) > 0 THEN t.param_sum / t.param_samples ELSE 0.0 END AS averageParameters,
    CASE WHEN coalesce(t.physical_lines, 0) > 0 THEN t.assign_sum / t.physical_lines ELSE 0.0 END AS averageVariables,
    coalesce(t.malformed_imports, 0)::BIGINT AS malformed_import_lines,
    r.fetch_error
  FROM repos r
  LEFT JOIN repo_totals t ON r.repository_url = t.repository_url
  LEFT JOIN repo_nest n ON r.repository_url = n.repository_url
  LEFT JOIN distinct_code d ON r.repository_url = d.repository_url
  LEFT JOIN libs l ON r.repository_url = l.repository_url
)
