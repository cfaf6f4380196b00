SELECT line_no, description
FROM record_versions
WHERE line_no IS NOT NULL
