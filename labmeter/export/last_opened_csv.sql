-- The report of last use, as text.
-- uses: last_opened
SELECT * REPLACE (strftime(r.last_opened, '%Y-%m-%d %H:%M:%S.%g') AS last_opened) FROM last_opened r
