SELECT pc.inventor_id, pc.country, pc.patent_count, s.n_countries,
       pc.country = a.country AS assigned
FROM (SELECT inventor_id, country, CAST(count(DISTINCT patent_id) AS BIGINT) AS patent_count
      FROM located GROUP BY inventor_id, country) pc
JOIN (SELECT inventor_id, CAST(count(DISTINCT country) AS BIGINT) AS n_countries
      FROM located WHERE inventor_id IS NOT NULL GROUP BY inventor_id HAVING count(DISTINCT country) > 1) s
  ON pc.inventor_id IS NOT DISTINCT FROM s.inventor_id
JOIN located_inventor_counts a ON pc.inventor_id IS NOT DISTINCT FROM a.inventor_id
