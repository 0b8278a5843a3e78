SELECT year, patent_type, CAST(count(*) AS BIGINT) AS patents_granted
FROM clean_patents WHERE year IS NOT NULL
GROUP BY year, patent_type
ORDER BY year, patent_type NULLS FIRST
