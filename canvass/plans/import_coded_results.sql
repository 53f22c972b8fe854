-- Coded rows resolved to candidate name and party by (contest, candidate code).
WITH c AS (
  SELECT DISTINCT contest_code, candidate_code, candidate_name, CASE WHEN regexp_replace(parties_code, '^[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+$', '', 'g') <> '' THEN parties_code END AS party_code
  FROM candidates
)
SELECT r.acm_id AS precinct_code, CASE WHEN length(r.contest_code) < 8 THEN lpad(r.contest_code, 8, '0') ELSE r.contest_code END AS contest_code, c.candidate_name, c.party_code,
       r.vote_count AS votes_amount, 0 AS under_votes, 0 AS over_votes
FROM coded_returns r JOIN c ON r.contest_code = c.contest_code AND r.candidate_code = c.candidate_code
