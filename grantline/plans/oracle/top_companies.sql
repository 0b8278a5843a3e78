SELECT name, patent_count FROM company_counts ORDER BY patent_count DESC, assignee_id NULLS FIRST LIMIT 20
