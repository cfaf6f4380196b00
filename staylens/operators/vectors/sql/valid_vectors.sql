SELECT * FROM checked_vectors WHERE status = 'valid'
