SELECT one.feature AS feature_a, other.feature AS feature_b,
    covar_pop(a.amount, b.amount) AS covariance,
    covariance / nullif(stddev_pop(a.amount) * stddev_pop(b.amount), 0) AS correlation
FROM feature_order one
JOIN feature_order other ON one.feature_no <= other.feature_no
LEFT JOIN feature_values a ON a.feature = one.feature
LEFT JOIN feature_values b ON b.feature = other.feature AND b.line_no = a.line_no
GROUP BY feature_a, feature_b
