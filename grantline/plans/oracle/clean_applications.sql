SELECT patent_id, filing_date FROM clean_applications
