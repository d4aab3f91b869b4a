-- Uploaded list: one trailing CR dropped, first CSV field (quoted fields unquoted,
-- doubled quotes undone), header = first line whose field is repository_url.
list_fields AS (
  SELECT line_no, line,
    CASE WHEN starts_with(regexp_replace(line, '\r$', ''), '"')
         THEN replace(regexp_extract(regexp_replace(line, '\r$', ''), '^"((?:[^"]|"")*)', 1), '""', '"')
         ELSE split_part(regexp_replace(line, '\r$', ''), ',', 1) END AS field
  FROM url_list
),
list_parsed AS (
  SELECT *, line_no = (SELECT min(line_no) FROM url_list) AND field = 'repository_url' AS is_header FROM list_fields
),
listed AS (
  SELECT field AS repository_url, line_no AS seq,
         regexp_extract(regexp_replace(field, '/+$', ''), '[^/]*$') AS repo_key
  FROM list_parsed WHERE NOT is_header AND field <> ''
),
dedup AS (
  SELECT repo_key, arg_min(repository_url, seq) AS repository_url, min(seq) AS seq
  FROM listed WHERE repo_key <> '' GROUP BY repo_key
),
-- Queue records: one per (partition, offset), values decoded like file contents.
queue AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value FROM url_messages
),
queue_decoded AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN value IS NULL THEN NULL ELSE {decode:value} END AS repository_url
  FROM queue
),
queue_keyed AS (
  SELECT *, regexp_extract(regexp_replace(repository_url, '/+$', ''), '[^/]*$') AS repo_key FROM queue_decoded
),
-- Legacy result lines: trailing white space and one comma removed; a good line is
-- a JSON object whose repository_url is a string; bare NaN reads as null.
legacy_rows AS (
  SELECT DISTINCT ON (instance, line_no) instance, line_no, shipped_at, line,
    regexp_replace(regexp_replace(regexp_replace(line, '\s+$', ''), ',$', ''), ':\s*NaN\s*([,}])', ':null\1', 'g') AS body
  FROM result_log
),
legacy_good AS (
  SELECT instance, line_no, shipped_at,
    json_extract_string(body, '$.repository_url') AS repository_url,
    CASE WHEN json_type(body, '$.numberOfLines') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.numberOfLines')::BIGINT END AS numberOfLines,
    CASE WHEN json_type(body, '$.libraries') IS NOT NULL AND json_type(body, '$.libraries') <> 'NULL' THEN json_extract_string(body, '$.libraries') END AS libraries,
    CASE WHEN json_type(body, '$.nestingFactor') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.nestingFactor')::DOUBLE END AS nestingFactor,
    CASE WHEN json_type(body, '$.codeDuplication') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.codeDuplication')::DOUBLE END AS codeDuplication,
    CASE WHEN json_type(body, '$.averageParameters') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.averageParameters')::DOUBLE END AS averageParameters,
    CASE WHEN json_type(body, '$.averageVariables') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.averageVariables')::DOUBLE END AS averageVariables
  FROM legacy_rows
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.repository_url') = 'VARCHAR'
),
legacy_keyed AS (
  SELECT *, regexp_extract(regexp_replace(repository_url, '/+$', ''), '[^/]*$') AS repo_key FROM legacy_good
),
stored_keys AS (
  SELECT DISTINCT repo_key FROM legacy_keyed WHERE repo_key <> ''
),
merged AS (
  SELECT repo_key, repository_url, numberOfLines, libraries, nestingFactor, codeDuplication, averageParameters,
         averageVariables, instance, line_no, shipped_at, n_records, n_instances
  FROM (
    SELECT *,
      row_number() OVER (PARTITION BY repo_key ORDER BY shipped_at, instance, line_no) AS rn,
      count(*) OVER (PARTITION BY repo_key) AS n_records,
      count(DISTINCT instance) OVER (PARTITION BY repo_key) AS n_instances
    FROM legacy_keyed WHERE repo_key <> ''
  ) w WHERE rn = 1
)
