-- Every non-empty line after the header of a readable download, with its verdict.
WITH files AS (
    SELECT download_id, string_split(replace(body, E'\r\n', E'\n'), E'\n') AS parts FROM automation_downloads
),
lines AS (
    SELECT download_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS line_no FROM files
),
tokens AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw FROM lines
),
records AS (
    SELECT download_id, line_no, line, CASE WHEN array_to_string(raw, ',') = line
        THEN [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '') FOR f IN raw]
    END AS fields
    FROM tokens
),
picked AS (
    SELECT
        r.download_id, r.line_no, len(r.fields) = len(h.fields) AS well_shaped,
        r.fields[list_position(h.fields, 'tenant')] AS tenant,
        r.fields[list_position(h.fields, 'project')] AS project,
        [r.fields[list_position(h.fields, n)] FOR n IN ['executions', 'passed', 'failed', 'duration_millis']]
            AS numbers
    FROM records r JOIN records h ON h.download_id = r.download_id AND h.line_no = 1
    WHERE r.line_no > 1 AND r.line <> ''
        AND list_has_all(h.fields, ['tenant', 'project', 'executions', 'passed', 'failed', 'duration_millis'])
)
SELECT
    download_id, line_no,
    CASE
        WHEN well_shaped IS NOT TRUE THEN 'bad_shape'
        WHEN tenant IS NULL THEN 'no_tenant'
        WHEN len([n FOR n IN numbers IF regexp_full_match(n, '[0-9]{1,18}')]) < 4 THEN 'bad_number'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'ok', lower(tenant), NULL) AS fqdn,
    if(verdict = 'ok', picked.project, NULL) AS project,
    if(verdict = 'ok', numbers[1], NULL)::BIGINT AS executions,
    if(verdict = 'ok', numbers[2], NULL)::BIGINT AS passed,
    if(verdict = 'ok', numbers[3], NULL)::BIGINT AS failed,
    if(verdict = 'ok', numbers[4], NULL)::BIGINT AS duration_millis
FROM picked
