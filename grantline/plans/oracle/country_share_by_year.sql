SELECT t.year, t.country, t.patent_count, y.year_patents,
       100.0 * t.patent_count / y.year_patents AS share_pct
FROM (SELECT p.year, l.country, CAST(count(DISTINCT p.patent_id) AS BIGINT) AS patent_count
      FROM (SELECT DISTINCT patent_id, year FROM clean_patents WHERE year IS NOT NULL) p
      JOIN located l ON p.patent_id = l.patent_id
      GROUP BY p.year, l.country) t
JOIN (SELECT p.year, CAST(count(DISTINCT p.patent_id) AS BIGINT) AS year_patents
      FROM (SELECT DISTINCT patent_id, year FROM clean_patents WHERE year IS NOT NULL) p
      JOIN located l ON p.patent_id = l.patent_id
      GROUP BY p.year) y
ON t.year = y.year
