-- Ballots and turnout per padded precinct and contest, repeated counts taken once.
WITH g AS (
  SELECT CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END AS precinct_code, CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END AS contest_code,
         CAST(coalesce(sum(votes_amount), 0) AS BIGINT) AS votes, max(under_votes) AS under_votes,
         max(over_votes) AS over_votes, max(number_voters) AS registered
  FROM vote_returns GROUP BY CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END, CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END
)
SELECT precinct_code, contest_code, votes, under_votes, over_votes, registered,
       (votes + coalesce(under_votes, 0) + coalesce(over_votes, 0))::DOUBLE AS ballots,
       CASE WHEN registered IS NOT NULL AND registered <> 0
            THEN (votes + coalesce(under_votes, 0) + coalesce(over_votes, 0))::DOUBLE / registered END AS turnout
FROM g
