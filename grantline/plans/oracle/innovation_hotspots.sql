, positions AS (
  SELECT DISTINCT location_id, radians(latitude) AS lat, radians(longitude) AS lon FROM g_location
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND location_id IN (SELECT location_id FROM clean_inventors)),
near AS (
  SELECT DISTINCT a.location_id, b.location_id AS near_id FROM positions a, positions b
  WHERE 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 50)
SELECT n.location_id, count(DISTINCT near_id) - 1 AS near_places,
       count(DISTINCT patent_id) FILTER (near_id = n.location_id) AS own_patent_count,
       count(DISTINCT patent_id) AS patent_count, count(DISTINCT inventor_id) AS inventor_count
FROM near n JOIN clean_inventors i ON i.location_id = near_id GROUP BY n.location_id
