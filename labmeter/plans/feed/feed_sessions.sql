-- The sessions in the feed.
-- uses: feed_export
SELECT * FROM feed_export WHERE feed_type <> 'Unused'
