SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE inventor_id IS NULL) AS BIGINT) AS n_null_inventor,
       CAST(count(*) FILTER (WHERE company_id IS NULL) AS BIGINT) AS n_null_company,
       CAST(count(DISTINCT patent_id) AS BIGINT) AS n_patents
FROM relationships
