SELECT year, patents_granted FROM yearly ORDER BY year
