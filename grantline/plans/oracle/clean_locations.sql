SELECT location_id, country FROM clean_locations
