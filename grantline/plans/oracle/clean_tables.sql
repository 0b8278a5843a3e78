-- Cleaned tables and shared counts, written as DuckDB CTEs over the raw feeds
-- (g_patent, g_patent_abstract, g_inventor, g_location, g_assignee,
-- g_application). Each reference query starts with these.
null_tokens(tok) AS (
  VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
         ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'),
         ('n/a'), ('nan'), ('null')),
raw_patents AS (
  SELECT CASE WHEN patent_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_id END AS patent_id,
         CASE WHEN patent_type IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_type END AS patent_type,
         CASE WHEN patent_date IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_date END AS patent_date,
         CASE WHEN patent_title IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_title END AS patent_title
  FROM g_patent),
raw_patents_y AS (
  SELECT *, CASE WHEN regexp_full_match(substr(patent_date, 1, 4), '[0-9]{4}')
                 THEN CAST(substr(patent_date, 1, 4) AS INTEGER) END AS year
  FROM raw_patents),
clean_patents AS (
  SELECT patent_id, patent_type, patent_date, patent_title, year FROM raw_patents_y WHERE year >= 2015),
raw_inventors AS (
  SELECT CASE WHEN patent_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_id END AS patent_id,
         inventor_sequence,
         CASE WHEN inventor_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE inventor_id END AS inventor_id,
         CASE WHEN disambig_inventor_name_first IN (SELECT tok FROM null_tokens) THEN NULL
              ELSE disambig_inventor_name_first END AS disambig_inventor_name_first,
         CASE WHEN disambig_inventor_name_last IN (SELECT tok FROM null_tokens) THEN NULL
              ELSE disambig_inventor_name_last END AS disambig_inventor_name_last,
         CASE WHEN gender_code IN (SELECT tok FROM null_tokens) THEN NULL ELSE gender_code END AS gender_code,
         CASE WHEN location_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE location_id END AS location_id
  FROM g_inventor),
inventor_names AS (
  SELECT patent_id, inventor_id, location_id,
         regexp_replace(coalesce(disambig_inventor_name_first, '') || ' ' || coalesce(disambig_inventor_name_last, ''),
           '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z',
           '', 'g') AS stripped
  FROM raw_inventors
  WHERE patent_id IN (SELECT patent_id FROM clean_patents)),
clean_inventors AS (
  SELECT DISTINCT patent_id, inventor_id,
         CASE WHEN stripped IN (SELECT tok FROM null_tokens) THEN NULL ELSE stripped END AS name,
         location_id
  FROM inventor_names),
raw_locations AS (
  SELECT CASE WHEN location_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE location_id END AS location_id,
         CASE WHEN disambig_country IN (SELECT tok FROM null_tokens) THEN NULL ELSE disambig_country END AS country
  FROM g_location),
clean_locations AS (
  SELECT DISTINCT location_id, country FROM raw_locations WHERE country IS NOT NULL),
raw_assignees AS (
  SELECT CASE WHEN patent_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_id END AS patent_id,
         CASE WHEN assignee_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE assignee_id END AS assignee_id,
         CASE WHEN disambig_assignee_organization IN (SELECT tok FROM null_tokens) THEN NULL
              ELSE disambig_assignee_organization END AS organization,
         CASE WHEN assignee_type IN (SELECT tok FROM null_tokens) THEN NULL ELSE assignee_type END AS assignee_type
  FROM g_assignee),
clean_companies AS (
  SELECT DISTINCT patent_id, assignee_id, organization AS name, assignee_type
  FROM raw_assignees
  WHERE patent_id IN (SELECT patent_id FROM clean_patents) AND organization IS NOT NULL),
raw_applications AS (
  SELECT CASE WHEN patent_id IN (SELECT tok FROM null_tokens) THEN NULL ELSE patent_id END AS patent_id,
         CASE WHEN filing_date IN (SELECT tok FROM null_tokens) THEN NULL ELSE filing_date END AS filing_date,
         feed_row
  FROM g_application),
scoped_applications AS (
  SELECT *, CASE WHEN regexp_full_match(substr(filing_date, 1, 4), '[0-9]{4}')
                 THEN CAST(substr(filing_date, 1, 4) AS INTEGER) END AS filing_year
  FROM raw_applications
  WHERE patent_id IN (SELECT patent_id FROM clean_patents)),
clean_applications AS (
  SELECT patent_id, filing_date FROM (
    SELECT patent_id, filing_date,
           row_number() OVER (PARTITION BY patent_id ORDER BY feed_row, filing_date) AS rn
    FROM scoped_applications WHERE filing_year >= 1900)
  WHERE rn = 1),
rel_inventor_pairs AS (SELECT DISTINCT patent_id, inventor_id FROM clean_inventors),
rel_company_pairs AS (SELECT DISTINCT patent_id, assignee_id AS company_id FROM clean_companies),
relationships AS (
  SELECT coalesce(i.patent_id, c.patent_id) AS patent_id, i.inventor_id, c.company_id
  FROM rel_inventor_pairs i FULL OUTER JOIN rel_company_pairs c ON i.patent_id = c.patent_id),
inventor_counts AS (
  SELECT g.inventor_id, p.name, g.patent_count FROM
    (SELECT inventor_id, CAST(count(DISTINCT patent_id) AS BIGINT) AS patent_count
     FROM clean_inventors GROUP BY inventor_id) g
  JOIN (SELECT inventor_id, name FROM (
          SELECT inventor_id, name, row_number() OVER (
            PARTITION BY inventor_id ORDER BY patent_id NULLS FIRST, name NULLS FIRST) AS rn
          FROM clean_inventors) WHERE rn = 1) p
  ON g.inventor_id IS NOT DISTINCT FROM p.inventor_id),
company_counts AS (
  SELECT g.assignee_id, p.name, g.patent_count FROM
    (SELECT assignee_id, CAST(count(DISTINCT patent_id) AS BIGINT) AS patent_count
     FROM clean_companies GROUP BY assignee_id) g
  JOIN (SELECT assignee_id, name FROM (
          SELECT assignee_id, name, row_number() OVER (
            PARTITION BY assignee_id ORDER BY patent_id NULLS FIRST, name NULLS FIRST) AS rn
          FROM clean_companies) WHERE rn = 1) p
  ON g.assignee_id IS NOT DISTINCT FROM p.assignee_id),
located AS (
  SELECT i.patent_id, i.inventor_id, i.name, i.location_id, l.country
  FROM clean_inventors i JOIN clean_locations l ON i.location_id = l.location_id),
country_counts AS (
  SELECT country, CAST(count(DISTINCT patent_id) AS BIGINT) AS patent_count FROM located GROUP BY country),
located_inventor_counts AS (
  SELECT g.inventor_id, p.name, p.country, g.patent_count FROM
    (SELECT inventor_id, CAST(count(DISTINCT patent_id) AS BIGINT) AS patent_count
     FROM located GROUP BY inventor_id) g
  JOIN (SELECT inventor_id, name, country FROM (
          SELECT inventor_id, name, country, row_number() OVER (
            PARTITION BY inventor_id ORDER BY patent_id NULLS FIRST, name NULLS FIRST, country NULLS FIRST) AS rn
          FROM located) WHERE rn = 1) p
  ON g.inventor_id IS NOT DISTINCT FROM p.inventor_id),
country_leaders AS (
  SELECT country, inventor_id, name, patent_count FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY patent_count DESC, inventor_id NULLS FIRST) AS rn
    FROM located_inventor_counts)
  WHERE rn = 1),
totals AS (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM clean_patents) AS total_patents,
         (SELECT CAST(count(DISTINCT inventor_id) AS BIGINT) FROM clean_inventors) AS total_inventors,
         (SELECT CAST(count(DISTINCT assignee_id) AS BIGINT) FROM clean_companies) AS total_companies),
yearly AS (
  SELECT year, CAST(count(*) AS BIGINT) AS patents_granted FROM clean_patents
  WHERE year IS NOT NULL GROUP BY year),
top_inventor_list AS (
  SELECT CAST(row_number() OVER (ORDER BY patent_count DESC, inventor_id NULLS FIRST) AS INTEGER) AS position,
         name, patent_count
  FROM inventor_counts ORDER BY patent_count DESC, inventor_id NULLS FIRST LIMIT 10),
top_company_list AS (
  SELECT CAST(row_number() OVER (ORDER BY patent_count DESC, assignee_id NULLS FIRST) AS INTEGER) AS position,
         name, patent_count
  FROM company_counts ORDER BY patent_count DESC, assignee_id NULLS FIRST LIMIT 10),
top_country_list AS (
  SELECT CAST(row_number() OVER (ORDER BY patent_count DESC, country) AS INTEGER) AS position,
         country, patent_count
  FROM country_counts ORDER BY patent_count DESC, country LIMIT 20)
