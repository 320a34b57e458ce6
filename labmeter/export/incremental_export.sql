-- The files of a first on-premises export hold the whole feed.
-- uses: feed_export
SELECT * FROM feed_export
