SELECT inventor_id, name, patent_count FROM inventor_counts
