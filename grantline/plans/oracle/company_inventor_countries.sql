SELECT p.assignee_id, c.name, p.country, p.patent_count FROM
  (SELECT o.assignee_id, l.country, CAST(count(DISTINCT o.patent_id) AS BIGINT) AS patent_count
   FROM (SELECT DISTINCT patent_id, assignee_id FROM clean_companies) o
   JOIN (SELECT DISTINCT patent_id, country FROM located) l ON o.patent_id = l.patent_id
   GROUP BY o.assignee_id, l.country) p
JOIN company_counts c ON p.assignee_id IS NOT DISTINCT FROM c.assignee_id
