SELECT * FROM file_hours
