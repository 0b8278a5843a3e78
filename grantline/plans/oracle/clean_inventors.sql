SELECT patent_id, inventor_id, name, location_id FROM clean_inventors
