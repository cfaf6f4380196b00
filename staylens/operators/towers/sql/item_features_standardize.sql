WITH scales AS (
    SELECT feature, avg(amount) AS mean, stddev_pop(amount) AS deviation FROM feature_values GROUP BY feature
)
SELECT line_no,
    list(amount::FLOAT ORDER BY feature_no) AS features,
    list(if(deviation > 0, (amount - mean) / deviation, 0) ORDER BY feature_no) AS standardized
FROM feature_values
JOIN scales USING (feature)
GROUP BY line_no
