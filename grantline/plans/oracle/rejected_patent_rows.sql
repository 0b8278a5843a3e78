SELECT patent_id, patent_date, CASE WHEN patent_date IS NULL THEN 'missing' ELSE 'unreadable' END AS reason
FROM raw_patents_y WHERE year IS NULL
