-- Key, required-value and reference violations of the four reference tables.
WITH cand AS (SELECT contest_code, candidate_code, candidate_name, CASE WHEN regexp_replace(parties_code, '^[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+$', '', 'g') <> '' THEN parties_code END AS parties_code FROM candidates)
SELECT 'parties' AS table_name, 'duplicate_key' AS rule, parties_code AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM parties WHERE parties_code IS NOT NULL GROUP BY parties_code HAVING count(*) > 1
UNION ALL SELECT 'contests', 'duplicate_key', contest_code, count(*) FROM contests WHERE contest_code IS NOT NULL GROUP BY contest_code HAVING count(*) > 1
UNION ALL SELECT 'precincts', 'duplicate_key', acm_id, count(*) FROM precincts WHERE acm_id IS NOT NULL GROUP BY acm_id HAVING count(*) > 1
UNION ALL SELECT 'candidates', 'duplicate_key', concat_ws('|', contest_code, candidate_code), count(*) FROM cand
  WHERE contest_code IS NOT NULL AND candidate_code IS NOT NULL GROUP BY contest_code, candidate_code HAVING count(*) > 1
UNION ALL SELECT 'parties', 'missing_value', parties_code, count(*) FROM parties WHERE parties_code IS NULL OR parties_name IS NULL GROUP BY parties_code
UNION ALL SELECT 'contests', 'missing_value', contest_code, count(*) FROM contests WHERE contest_code IS NULL OR contest_name IS NULL GROUP BY contest_code
UNION ALL SELECT 'precincts', 'missing_value', acm_id, count(*) FROM precincts WHERE acm_id IS NULL GROUP BY acm_id
UNION ALL SELECT 'candidates', 'missing_value', concat_ws('|', contest_code, candidate_code), count(*) FROM cand
  WHERE contest_code IS NULL OR candidate_code IS NULL OR candidate_name IS NULL GROUP BY concat_ws('|', contest_code, candidate_code)
UNION ALL SELECT 'candidates', 'unknown_contest', concat_ws('|', contest_code, candidate_code), count(*) FROM cand
  WHERE NOT EXISTS (SELECT 1 FROM contests c WHERE c.contest_code IS NOT DISTINCT FROM cand.contest_code)
  GROUP BY concat_ws('|', contest_code, candidate_code)
UNION ALL SELECT 'candidates', 'unknown_party', concat_ws('|', contest_code, candidate_code), count(*) FROM cand
  WHERE parties_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parties p WHERE p.parties_code = cand.parties_code)
  GROUP BY concat_ws('|', contest_code, candidate_code)
UNION ALL SELECT 'precincts', 'shared_clustered_prec', CASE WHEN length(clustered_prec) < 8 THEN lpad(clustered_prec, 8, '0') ELSE clustered_prec END, count(*) FROM precincts
  WHERE clustered_prec IS NOT NULL GROUP BY CASE WHEN length(clustered_prec) < 8 THEN lpad(clustered_prec, 8, '0') ELSE clustered_prec END HAVING count(*) > 1
