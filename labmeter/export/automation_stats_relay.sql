-- What a destination receives of each download.
SELECT
    download_id, service,
    make_timestamp(start_millis * 1000) AS window_start, make_timestamp(end_millis * 1000) AS window_end,
    greatest(len(string_split(body, E'\n')) - 2, 0) AS records,
    records > 0 AS sent,
    if(sent, strlen(body), NULL) AS delivered_bytes,
    if(sent, sha256(body), NULL) AS delivered_sha256
FROM automation_downloads
