SELECT DISTINCT * FROM impressions
