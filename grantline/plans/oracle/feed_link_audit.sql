, grants AS (SELECT DISTINCT patent_id AS value FROM raw_patents WHERE patent_id IS NOT NULL),
places AS (SELECT DISTINCT location_id AS value FROM raw_locations WHERE location_id IS NOT NULL),
refs AS (
  SELECT 'g_patent_abstract' AS feed, 'patent_id' AS column_name, patent_id AS value FROM g_patent_abstract
  UNION ALL SELECT 'g_inventor', 'patent_id', patent_id FROM g_inventor
  UNION ALL SELECT 'g_assignee', 'patent_id', patent_id FROM g_assignee
  UNION ALL SELECT 'g_application', 'patent_id', patent_id FROM g_application
  UNION ALL SELECT 'g_inventor', 'location_id', location_id FROM g_inventor
  UNION ALL SELECT 'g_assignee', 'location_id', location_id FROM g_assignee),
links AS (
  SELECT feed, column_name, CASE WHEN value IN (SELECT tok FROM null_tokens) THEN NULL ELSE value END AS value FROM refs),
targets AS (SELECT 'patent_id' AS column_name, value FROM grants UNION ALL SELECT 'location_id', value FROM places),
checked AS (
  SELECT l.*, t.value IS NOT NULL AS found FROM links l LEFT JOIN targets t ON t.column_name = l.column_name AND t.value = l.value)
SELECT feed, column_name, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value IS NOT NULL AND NOT found) AS n_unmatched,
       count(DISTINCT value) FILTER (NOT found) AS n_unmatched_values,
       any_value(n_targets) - count(DISTINCT value) FILTER (found) AS n_unused
FROM checked JOIN (SELECT column_name, count(*) AS n_targets FROM targets GROUP BY ALL) USING (column_name)
GROUP BY feed, column_name
