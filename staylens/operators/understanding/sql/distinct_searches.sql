SELECT DISTINCT * FROM search_log
