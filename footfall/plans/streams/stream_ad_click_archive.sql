SELECT * EXCLUDE (interval_end, date) FROM clicks
