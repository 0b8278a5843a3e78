SELECT p.year, CASE WHEN a.patent_id IS NULL THEN 'no owner'
                    WHEN a.assignee_type = '2' THEN 'US company'
                    WHEN a.assignee_type = '3' THEN 'foreign company'
                    WHEN a.assignee_type IN ('4', '5') THEN 'individual'
                    WHEN a.assignee_type = '6' THEN 'government'
                    ELSE 'other' END AS owner_type,
       count(DISTINCT p.patent_id) AS patent_count
FROM clean_patents p LEFT JOIN raw_assignees a ON a.patent_id = p.patent_id
WHERE p.patent_id IS NOT NULL
GROUP BY ALL
