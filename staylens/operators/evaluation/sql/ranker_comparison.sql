WITH figures AS (
    SELECT * FROM ranking_metrics UNPIVOT (figure FOR metric IN (ndcg, reciprocal_rank, "precision", recall))
), paired AS (
    SELECT metric, a.figure AS baseline, b.figure AS candidate, b.figure - a.figure AS change
    FROM figures a
    JOIN figures b USING (search_id, metric)
    WHERE a.ranker = 'baseline' AND b.ranker = 'candidate'
)
SELECT metric,
    count(change) AS searches,
    avg(baseline) AS baseline_mean,
    avg(candidate) AS candidate_mean,
    avg(change) AS difference,
    if(stddev_samp(change) > 1e-12, difference * sqrt(searches) / stddev_samp(change), NULL) AS t_value
FROM (SELECT unnest(['ndcg', 'reciprocal_rank', 'precision', 'recall']) AS metric)
LEFT JOIN paired USING (metric)
GROUP BY metric
