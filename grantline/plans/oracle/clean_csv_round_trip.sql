SELECT patent_id, patent_type, patent_date, patent_title, year FROM clean_patents
