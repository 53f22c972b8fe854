-- Per contest and region: voters, votes, turnout and the leading candidate's party name.
WITH regions AS (
  SELECT CASE WHEN length(clustered_prec) < 8 THEN lpad(clustered_prec, 8, '0') ELSE clustered_prec END AS code, min(reg_name) AS reg_name FROM precincts GROUP BY CASE WHEN length(clustered_prec) < 8 THEN lpad(clustered_prec, 8, '0') ELSE clustered_prec END
),
turnout AS (
  SELECT CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END AS precinct_code, CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END AS contest_code,
         coalesce(sum(votes_amount), 0) AS votes, max(number_voters) AS registered,
         (coalesce(sum(votes_amount), 0) + coalesce(max(under_votes), 0) + coalesce(max(over_votes), 0))::DOUBLE AS ballots
  FROM vote_returns GROUP BY CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END, CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END
), t AS (
  SELECT t.contest_code, r.reg_name, CAST(sum(t.registered) AS BIGINT) AS registered,
         CAST(sum(t.votes) AS BIGINT) AS votes_cast, sum(t.ballots) AS ballots
  FROM turnout t LEFT JOIN regions r ON t.precinct_code = r.code GROUP BY t.contest_code, r.reg_name
), cand AS (
  SELECT CASE WHEN length(v.contest_code) < 8 THEN lpad(v.contest_code, 8, '0') ELSE v.contest_code END AS contest_code, r.reg_name, v.candidate_name, v.party_code, sum(v.votes_amount) AS v
  FROM vote_returns v LEFT JOIN regions r ON CASE WHEN length(v.precinct_code) < 8 THEN lpad(v.precinct_code, 8, '0') ELSE v.precinct_code END = r.code
  GROUP BY ALL
), leaders AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contest_code, reg_name
      ORDER BY v DESC NULLS LAST, candidate_name ASC NULLS LAST, party_code ASC NULLS LAST) AS rn FROM cand)
  WHERE rn = 1
)
SELECT t.contest_code, t.reg_name, t.registered, t.votes_cast,
       CASE WHEN t.registered IS NOT NULL AND t.registered <> 0 THEN t.ballots / t.registered END AS turnout,
       l.candidate_name AS leader, regexp_replace(p.parties_name, '^[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+$', '', 'g') AS leader_party
FROM t LEFT JOIN leaders l ON l.contest_code = t.contest_code AND l.reg_name IS NOT DISTINCT FROM t.reg_name
LEFT JOIN parties p ON p.parties_code = l.party_code
