-- Votes cast, overvotes and undervotes per contest at the national level.
WITH joined AS (
  SELECT f.contest_code, f.candidate_name, f.party_code, f.votes_amount, f.over_votes, f.under_votes,
         d.reg_name, d.prv_name, d.mun_name, d.brgy_name, d.pollplace
  FROM (SELECT CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END AS pc, CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END AS contest_code,
               candidate_name, party_code, votes_amount, over_votes, under_votes
        FROM vote_returns) f
  LEFT JOIN (SELECT CASE WHEN length(clustered_prec) < 8 THEN lpad(clustered_prec, 8, '0') ELSE clustered_prec END AS cp, reg_name, prv_name, mun_name, brgy_name, pollplace
             FROM precincts) d ON f.pc = d.cp
),
levels AS (
  SELECT 'national' AS level, contest_code, CAST(NULL AS VARCHAR) AS reg_name, CAST(NULL AS VARCHAR) AS prv_name, CAST(NULL AS VARCHAR) AS mun_name, CAST(NULL AS VARCHAR) AS brgy_name, CAST(NULL AS VARCHAR) AS pollplace, candidate_name, party_code,
         CAST(sum(votes_amount) AS BIGINT) AS total_votes,
         CAST(sum(over_votes) AS BIGINT) AS total_over_votes,
         CAST(sum(under_votes) AS BIGINT) AS total_under_votes
  FROM joined GROUP BY contest_code, candidate_name, party_code
  UNION ALL
  SELECT 'region' AS level, contest_code, reg_name, CAST(NULL AS VARCHAR) AS prv_name, CAST(NULL AS VARCHAR) AS mun_name, CAST(NULL AS VARCHAR) AS brgy_name, CAST(NULL AS VARCHAR) AS pollplace, candidate_name, party_code,
         CAST(sum(votes_amount) AS BIGINT) AS total_votes,
         CAST(sum(over_votes) AS BIGINT) AS total_over_votes,
         CAST(sum(under_votes) AS BIGINT) AS total_under_votes
  FROM joined GROUP BY contest_code, reg_name, candidate_name, party_code
  UNION ALL
  SELECT 'province' AS level, contest_code, reg_name, prv_name, CAST(NULL AS VARCHAR) AS mun_name, CAST(NULL AS VARCHAR) AS brgy_name, CAST(NULL AS VARCHAR) AS pollplace, candidate_name, party_code,
         CAST(sum(votes_amount) AS BIGINT) AS total_votes,
         CAST(sum(over_votes) AS BIGINT) AS total_over_votes,
         CAST(sum(under_votes) AS BIGINT) AS total_under_votes
  FROM joined GROUP BY contest_code, reg_name, prv_name, candidate_name, party_code
  UNION ALL
  SELECT 'municipality' AS level, contest_code, reg_name, prv_name, mun_name, CAST(NULL AS VARCHAR) AS brgy_name, CAST(NULL AS VARCHAR) AS pollplace, candidate_name, party_code,
         CAST(sum(votes_amount) AS BIGINT) AS total_votes,
         CAST(sum(over_votes) AS BIGINT) AS total_over_votes,
         CAST(sum(under_votes) AS BIGINT) AS total_under_votes
  FROM joined GROUP BY contest_code, reg_name, prv_name, mun_name, candidate_name, party_code
  UNION ALL
  SELECT 'barangay' AS level, contest_code, reg_name, prv_name, mun_name, brgy_name, CAST(NULL AS VARCHAR) AS pollplace, candidate_name, party_code,
         CAST(sum(votes_amount) AS BIGINT) AS total_votes,
         CAST(sum(over_votes) AS BIGINT) AS total_over_votes,
         CAST(sum(under_votes) AS BIGINT) AS total_under_votes
  FROM joined GROUP BY contest_code, reg_name, prv_name, mun_name, brgy_name, candidate_name, party_code
  UNION ALL
  SELECT 'pollplace' AS level, contest_code, reg_name, prv_name, mun_name, brgy_name, pollplace, candidate_name, party_code,
         CAST(sum(votes_amount) AS BIGINT) AS total_votes,
         CAST(sum(over_votes) AS BIGINT) AS total_over_votes,
         CAST(sum(under_votes) AS BIGINT) AS total_under_votes
  FROM joined GROUP BY contest_code, reg_name, prv_name, mun_name, brgy_name, pollplace, candidate_name, party_code
)
SELECT contest_code, CAST(coalesce(sum(total_votes), 0) AS BIGINT) AS votes_cast,
       CAST(coalesce(sum(total_over_votes), 0) AS BIGINT) AS over_votes,
       CAST(coalesce(sum(total_under_votes), 0) AS BIGINT) AS under_votes
FROM levels WHERE level = 'national' GROUP BY contest_code
