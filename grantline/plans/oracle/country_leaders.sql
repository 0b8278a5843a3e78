SELECT country, inventor_id, name, patent_count FROM country_leaders
