-- Regions present in the region level, NULL and empty names dropped.
WITH joined AS (
  SELECT f.contest_code, f.candidate_name, f.party_code, f.votes_amount, f.over_votes, f.under_votes,
         d.reg_name, d.prv_name, d.mun_name, d.brgy_name, d.pollplace
  FROM (SELECT CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END AS pc, CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END AS contest_code,
               candidate_name, party_code, votes_amount, over_votes, under_votes
        FROM vote_returns) f
  LEFT JOIN (SELECT CASE WHEN length(clustered_prec) < 8 THEN lpad(clustered_prec, 8, '0') ELSE clustered_prec END AS cp, reg_name, prv_name, mun_name, brgy_name, pollplace
             FROM precincts) d ON f.pc = d.cp
)
SELECT DISTINCT reg_name AS name FROM joined
WHERE reg_name IS NOT NULL AND reg_name <> ''
