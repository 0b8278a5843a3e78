SELECT patent_id, inventor_id, company_id FROM relationships
WHERE company_id = (SELECT min(company_id) FROM relationships)
