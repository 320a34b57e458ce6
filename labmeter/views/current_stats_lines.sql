-- The good lines of the newest download of each request that has any.
-- uses: stats_lines
SELECT stats_lines.*, make_timestamp(start_millis * 1000)::DATE AS stats_date
FROM stats_lines JOIN automation_downloads USING (download_id)
WHERE verdict = 'ok'
QUALIFY download_id = max(download_id) OVER (PARTITION BY service, start_millis, end_millis)
