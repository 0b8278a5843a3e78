SELECT inventor_id,
       CAST(rank() OVER (ORDER BY patent_count DESC) AS BIGINT) AS rank,
       CAST(dense_rank() OVER (ORDER BY patent_count DESC) AS BIGINT) AS dense_rank,
       CAST(ntile(10) OVER (ORDER BY patent_count DESC, inventor_id NULLS FIRST) AS BIGINT) AS decile,
       name, patent_count
FROM inventor_counts
