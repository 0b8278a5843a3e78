SELECT section, position, label, value, format('{:,}', value) AS value_text FROM (
  SELECT 'totals' AS section, 1 AS position, 'Total Patents' AS label, total_patents AS value FROM totals
  UNION ALL SELECT 'totals', 2, 'Total Inventors', total_inventors FROM totals
  UNION ALL SELECT 'totals', 3, 'Total Companies', total_companies FROM totals
  UNION ALL SELECT 'top_inventors', position, name, patent_count FROM top_inventor_list
  UNION ALL SELECT 'top_companies', position, name, patent_count FROM top_company_list
  UNION ALL SELECT 'top_countries', position, country, patent_count FROM top_country_list WHERE position <= 10)
