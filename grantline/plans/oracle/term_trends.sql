, texts AS (
  SELECT patent_id, patent_title AS text FROM clean_patents
  UNION ALL
  SELECT patent_id, patent_abstract FROM g_patent_abstract
  WHERE patent_id IN (SELECT patent_id FROM clean_patents)
    AND patent_abstract NOT IN (SELECT tok FROM null_tokens)),
words AS (
  SELECT DISTINCT patent_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')) AS word FROM texts),
year_totals AS (
  SELECT year, count(DISTINCT patent_id) AS year_patents FROM clean_patents GROUP BY year)
SELECT p.year, w.word, count(DISTINCT p.patent_id) AS patent_count, t.year_patents,
       100.0 * count(DISTINCT p.patent_id) / t.year_patents AS share_pct
FROM clean_patents p JOIN words w ON p.patent_id = w.patent_id JOIN year_totals t ON p.year = t.year
GROUP BY p.year, w.word, t.year_patents
