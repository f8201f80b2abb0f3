SELECT * FROM closed_live_hours
