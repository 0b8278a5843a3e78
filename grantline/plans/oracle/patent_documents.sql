, raw_abstracts AS (
  SELECT patent_id, patent_abstract FROM g_patent_abstract WHERE patent_abstract NOT IN (SELECT tok FROM null_tokens)),
located_people AS (
  SELECT DISTINCT patent_id, inventor_id, name, country FROM clean_inventors LEFT JOIN clean_locations USING (location_id)),
owners AS (SELECT DISTINCT patent_id, assignee_id, name FROM clean_companies)
SELECT p.patent_id, min(p.year) AS year,
       coalesce(list_sort(list(DISTINCT patent_title) FILTER (patent_title IS NOT NULL)), []) AS titles,
       coalesce((SELECT list_sort(list(DISTINCT patent_abstract)) FROM raw_abstracts a WHERE a.patent_id = p.patent_id), []) AS abstracts,
       (SELECT filing_date FROM clean_applications a WHERE a.patent_id = p.patent_id) AS filing_date,
       coalesce((SELECT list({'inventor_id': inventor_id, 'name': name, 'country': country}
                             ORDER BY inventor_id NULLS FIRST, name NULLS FIRST, country NULLS FIRST)
                 FROM located_people i WHERE i.patent_id = p.patent_id), []) AS inventors,
       coalesce((SELECT list({'company_id': assignee_id, 'name': name} ORDER BY assignee_id NULLS FIRST, name NULLS FIRST)
                 FROM owners c WHERE c.patent_id = p.patent_id), []) AS companies
FROM clean_patents p WHERE p.patent_id IS NOT NULL GROUP BY p.patent_id
