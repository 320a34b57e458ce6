-- How the used tokens of each charged reservation come about.
-- uses: reservation_charges
SELECT * EXCLUDE (username, initiated_by, handset_id, start_time, end_time) FROM reservation_charges
