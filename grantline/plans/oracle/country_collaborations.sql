, places AS (
  SELECT DISTINCT i.patent_id, i.inventor_id, l.country
  FROM clean_inventors i JOIN clean_locations l ON i.location_id = l.location_id
  WHERE i.inventor_id IS NOT NULL)
SELECT a.country AS country_a, b.country AS country_b, count(DISTINCT a.patent_id) AS patent_count
FROM places a JOIN places b
  ON a.patent_id = b.patent_id AND a.inventor_id <> b.inventor_id AND a.country < b.country
GROUP BY ALL
