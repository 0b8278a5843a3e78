SELECT patent_id, inventor_id, company_id FROM relationships
WHERE patent_id = (SELECT min(patent_id) FROM relationships)
