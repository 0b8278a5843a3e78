SELECT country, patents, share_pct, printf('%.1f%%', round(share_pct, 1)) AS share_text FROM (
  SELECT country, patent_count AS patents,
         100.0 * patent_count / sum(patent_count) OVER () AS share_pct
  FROM top_country_list WHERE position <= 10)
