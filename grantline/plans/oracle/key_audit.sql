SELECT 'patents' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT patent_id FROM clean_patents WHERE patent_id IS NOT NULL
          GROUP BY patent_id HAVING count(*) > 1)) AS n_duplicate_keys,
       CAST(count(*) FILTER (WHERE patent_id IS NULL) AS BIGINT) AS n_null_keys
FROM clean_patents
UNION ALL
SELECT 'locations', count(*),
       (SELECT count(*) FROM (SELECT location_id FROM clean_locations WHERE location_id IS NOT NULL
          GROUP BY location_id HAVING count(*) > 1)),
       count(*) FILTER (WHERE location_id IS NULL)
FROM clean_locations
UNION ALL
SELECT 'applications', count(*),
       (SELECT count(*) FROM (SELECT patent_id FROM clean_applications WHERE patent_id IS NOT NULL
          GROUP BY patent_id HAVING count(*) > 1)),
       count(*) FILTER (WHERE patent_id IS NULL)
FROM clean_applications
