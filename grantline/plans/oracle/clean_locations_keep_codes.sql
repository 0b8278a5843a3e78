SELECT DISTINCT nullif(location_id, '') AS location_id, disambig_country AS country
FROM g_location WHERE nullif(disambig_country, '') IS NOT NULL
