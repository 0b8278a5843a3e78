SELECT country, name, patent_count FROM country_leaders ORDER BY patent_count DESC, country LIMIT 20
