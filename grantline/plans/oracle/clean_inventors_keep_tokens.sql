SELECT DISTINCT patent_id, inventor_id, nullif(stripped, '') AS name, location_id FROM (
  SELECT patent_id, inventor_id, location_id,
         regexp_replace(coalesce(nullif(disambig_inventor_name_first, ''), '') || ' ' || coalesce(nullif(disambig_inventor_name_last, ''), ''),
           '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z',
           '', 'g') AS stripped
  FROM (SELECT nullif(patent_id, '') AS patent_id, nullif(inventor_id, '') AS inventor_id,
               disambig_inventor_name_first, disambig_inventor_name_last,
               nullif(location_id, '') AS location_id
        FROM g_inventor)
  WHERE patent_id IN (SELECT patent_id FROM clean_patents))
