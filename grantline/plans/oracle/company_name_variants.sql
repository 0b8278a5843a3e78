SELECT v.assignee_id, c.name, v.n_names, c.patent_count FROM
  (SELECT assignee_id, CAST(count(DISTINCT name) AS BIGINT) AS n_names
   FROM clean_companies WHERE assignee_id IS NOT NULL GROUP BY assignee_id HAVING count(DISTINCT name) > 1) v
JOIN company_counts c ON v.assignee_id IS NOT DISTINCT FROM c.assignee_id
