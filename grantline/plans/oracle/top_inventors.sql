SELECT name, patent_count FROM inventor_counts ORDER BY patent_count DESC, inventor_id NULLS FIRST LIMIT 20
