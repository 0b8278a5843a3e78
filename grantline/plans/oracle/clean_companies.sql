SELECT patent_id, assignee_id, name, assignee_type FROM clean_companies
