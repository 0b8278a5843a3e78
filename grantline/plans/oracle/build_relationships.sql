SELECT patent_id, inventor_id, company_id FROM relationships
