SELECT patent_id, patent_abstract FROM (
  SELECT CASE WHEN patent_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_id END AS patent_id,
         CASE WHEN patent_abstract IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_abstract END AS patent_abstract
  FROM g_patent_abstract)
WHERE patent_id IN (SELECT patent_id FROM clean_patents)
