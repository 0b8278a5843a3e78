SELECT DISTINCT patent_id FROM clean_patents
