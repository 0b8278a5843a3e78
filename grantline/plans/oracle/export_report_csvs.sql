SELECT 'top_inventors.csv' AS report, position, name AS label, patent_count AS value FROM top_inventor_list
UNION ALL SELECT 'top_companies.csv', position, name, patent_count FROM top_company_list
UNION ALL SELECT 'country_trends.csv', position, country, patent_count FROM top_country_list
UNION ALL SELECT 'yearly_trends.csv', CAST(row_number() OVER (ORDER BY year) AS INTEGER), CAST(year AS VARCHAR), patents_granted FROM yearly
