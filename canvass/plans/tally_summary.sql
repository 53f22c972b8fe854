-- Distinct precincts (as given), distinct padded contests and total votes.
SELECT CAST(count(DISTINCT precinct_code) AS BIGINT) AS precincts,
       CAST(count(DISTINCT CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END) AS BIGINT) AS contests,
       CAST(coalesce(sum(votes_amount), 0) AS BIGINT) AS total_votes
FROM vote_returns
