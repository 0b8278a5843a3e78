SELECT country, patent_count FROM country_counts ORDER BY patent_count DESC, country LIMIT 20
