, active AS (
  SELECT DISTINCT inventor_id, assignee_id AS company_id, year
  FROM clean_inventors JOIN clean_companies USING (patent_id) JOIN clean_patents USING (patent_id)
  WHERE inventor_id IS NOT NULL AND assignee_id IS NOT NULL),
joined AS (SELECT inventor_id, company_id, min(year) AS year FROM active GROUP BY ALL),
came AS (
  SELECT j.inventor_id, j.company_id, max(a.year) AS year
  FROM joined j JOIN active a ON a.inventor_id = j.inventor_id AND a.year < j.year GROUP BY ALL)
SELECT a.company_id AS from_company_id, c.company_id AS to_company_id, count(DISTINCT c.inventor_id) AS inventor_count
FROM came c JOIN active a ON a.inventor_id = c.inventor_id AND a.year = c.year GROUP BY ALL
