SELECT * EXCLUDE (vector_status)
FROM index_documents
WHERE vector_status IN ('valid', 'missing')
