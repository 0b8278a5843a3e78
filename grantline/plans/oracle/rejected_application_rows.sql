SELECT feed_row, patent_id, filing_date,
       CASE WHEN filing_date IS NULL THEN 'missing'
            WHEN filing_year IS NULL THEN 'unreadable'
            ELSE 'before_1900' END AS reason
FROM scoped_applications WHERE filing_year IS NULL OR filing_year < 1900
