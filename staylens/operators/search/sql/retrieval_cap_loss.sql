SELECT coalesce(destination, '') AS destination,
    count(DISTINCT search_id) AS searches,
    count(DISTINCT search_id) FILTER (candidates = 0) AS empty_searches,
    count(line_no) AS best_results,
    count(*) FILTER (list_contains(line_nos[:10], line_no)) AS kept_results,
    kept_results / nullif(best_results, 0) AS recall
FROM search_exact_capped
LEFT JOIN search_topk USING (search_id)
GROUP BY destination
