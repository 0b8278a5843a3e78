SELECT patent_id, inventor_sequence, inventor_id, disambig_inventor_name_first,
       disambig_inventor_name_last, gender_code, location_id
FROM raw_inventors
