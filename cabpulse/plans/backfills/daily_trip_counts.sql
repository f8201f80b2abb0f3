SELECT * FROM file_days
