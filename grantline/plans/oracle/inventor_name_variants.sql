SELECT v.inventor_id, c.name, v.n_names, c.patent_count FROM
  (SELECT inventor_id, CAST(count(DISTINCT name) AS BIGINT) AS n_names
   FROM clean_inventors WHERE inventor_id IS NOT NULL GROUP BY inventor_id HAVING count(DISTINCT name) > 1) v
JOIN inventor_counts c ON v.inventor_id IS NOT DISTINCT FROM c.inventor_id
