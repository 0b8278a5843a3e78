SELECT assignee_id, name, patent_count FROM company_counts
