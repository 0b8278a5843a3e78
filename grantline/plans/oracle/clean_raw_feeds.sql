SELECT 'patents' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM clean_patents) AS n_rows
UNION ALL SELECT 'inventors', (SELECT count(*) FROM clean_inventors)
UNION ALL SELECT 'locations', (SELECT count(*) FROM clean_locations)
UNION ALL SELECT 'companies', (SELECT count(*) FROM clean_companies)
UNION ALL SELECT 'applications', (SELECT count(*) FROM clean_applications)
UNION ALL SELECT 'relationships', (SELECT count(*) FROM relationships)
