SELECT 'patents' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM g_patent) AS rows_in,
       (SELECT CAST(count(*) AS BIGINT) FROM clean_patents) AS rows_out
UNION ALL SELECT 'inventors', (SELECT count(*) FROM g_inventor), (SELECT count(*) FROM clean_inventors)
UNION ALL SELECT 'locations', (SELECT count(*) FROM g_location), (SELECT count(*) FROM clean_locations)
UNION ALL SELECT 'companies', (SELECT count(*) FROM g_assignee), (SELECT count(*) FROM clean_companies)
UNION ALL SELECT 'applications', (SELECT count(*) FROM g_application), (SELECT count(*) FROM clean_applications)
UNION ALL SELECT 'relationships',
  (SELECT count(*) FROM clean_inventors) + (SELECT count(*) FROM clean_companies),
  (SELECT count(*) FROM relationships)
