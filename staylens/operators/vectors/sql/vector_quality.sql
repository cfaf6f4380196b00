SELECT source, status,
    count(*) AS vectors,
    coalesce(sum(len([x FOR x IN vector IF isnan(x)])), 0)::BIGINT AS nan_values,
    coalesce(sum(len([x FOR x IN vector IF isinf(x)])), 0)::BIGINT AS infinite_values,
    coalesce(sum(len([x FOR x IN vector IF x IS NULL])), 0)::BIGINT AS null_values
FROM checked_vectors
GROUP BY source, status
