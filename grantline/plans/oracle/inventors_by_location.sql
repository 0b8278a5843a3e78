SELECT patent_id, inventor_id, name, location_id FROM clean_inventors
WHERE location_id = (SELECT min(location_id) FROM clean_inventors)
