SELECT status, count(id) AS documents
FROM (
    VALUES ('valid', 'indexed_with_vector'), ('missing', 'indexed_without_vector'),
        ('wrong_length', 'rejected_length'), ('not_finite', 'rejected_value'), ('zero', 'rejected_zero')
) outcomes (vector_status, status)
LEFT JOIN index_documents USING (vector_status)
GROUP BY status
