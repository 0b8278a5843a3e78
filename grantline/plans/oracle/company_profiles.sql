, owners AS (SELECT DISTINCT patent_id, assignee_id FROM clean_companies WHERE assignee_id IS NOT NULL),
people AS (
  SELECT assignee_id, inventor_id, count(DISTINCT patent_id) AS n
  FROM owners JOIN clean_inventors USING (patent_id) WHERE inventor_id IS NOT NULL GROUP BY ALL)
SELECT c.assignee_id AS company_id, c.name, c.patent_count,
       (SELECT min(year) FROM owners o JOIN clean_patents USING (patent_id) WHERE o.assignee_id = c.assignee_id) AS first_year,
       (SELECT max(year) FROM owners o JOIN clean_patents USING (patent_id) WHERE o.assignee_id = c.assignee_id) AS last_year,
       (SELECT count(*) FROM people p WHERE p.assignee_id = c.assignee_id) AS inventor_count,
       (SELECT count(DISTINCT country) FROM owners o JOIN located USING (patent_id) WHERE o.assignee_id = c.assignee_id) AS country_count,
       (SELECT first(inventor_id ORDER BY n DESC, inventor_id) FROM people p WHERE p.assignee_id = c.assignee_id) AS lead_inventor_id,
       (SELECT count(DISTINCT o.patent_id) FROM owners o JOIN owners x ON x.patent_id = o.patent_id AND x.assignee_id != o.assignee_id
        WHERE o.assignee_id = c.assignee_id) AS joint_patent_count,
       (SELECT count(DISTINCT x.assignee_id) FROM owners o JOIN owners x ON x.patent_id = o.patent_id AND x.assignee_id != o.assignee_id
        WHERE o.assignee_id = c.assignee_id) AS partner_count
FROM company_counts c WHERE c.assignee_id IS NOT NULL
