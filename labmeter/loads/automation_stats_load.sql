-- The verdict on every downloaded line.
-- uses: stats_lines
SELECT * FROM stats_lines
