SELECT 'inventors' AS chart, CAST(11 - position AS INTEGER) AS position, name AS label, patent_count AS value
FROM (SELECT position + (10 - (SELECT count(*) FROM top_inventor_list)) AS position, name, patent_count FROM top_inventor_list)
UNION ALL
SELECT 'companies', CAST(11 - position AS INTEGER), name, patent_count
FROM (SELECT position + (10 - (SELECT count(*) FROM top_company_list)) AS position, name, patent_count FROM top_company_list)
UNION ALL
SELECT 'yearly', CAST(row_number() OVER (ORDER BY year) AS INTEGER), CAST(year AS VARCHAR), patents_granted FROM yearly
