SELECT country, patent_count FROM country_counts
