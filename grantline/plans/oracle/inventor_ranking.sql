SELECT rank, dense_rank, decile, name, patent_count FROM (
  SELECT CAST(rank() OVER (ORDER BY patent_count DESC) AS BIGINT) AS rank,
         CAST(dense_rank() OVER (ORDER BY patent_count DESC) AS BIGINT) AS dense_rank,
         CAST(ntile(10) OVER (ORDER BY patent_count DESC, inventor_id NULLS FIRST) AS BIGINT) AS decile,
         row_number() OVER (ORDER BY patent_count DESC, inventor_id NULLS FIRST) AS position,
         name, patent_count
  FROM inventor_counts)
WHERE position <= 20 ORDER BY position
