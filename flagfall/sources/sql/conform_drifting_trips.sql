SELECT * EXCLUDE (_source_file) FROM offered
