SELECT patent_id, inventor_id, company_id FROM relationships
WHERE inventor_id = (SELECT min(inventor_id) FROM relationships)
