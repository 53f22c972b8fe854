-- Leader of each nationwide contest (senate 003, party list 011) over all feed rows,
-- with the share floor(v / T * 1000 + 0.5) / 10 of the contest total T.
WITH d AS (
  SELECT CASE WHEN length(clustered_prec) < 8 THEN lpad(clustered_prec, 8, '0') ELSE clustered_prec END AS cp
  FROM precincts
), joined AS (
  SELECT f2.contest_code, f2.candidate_name, f2.party_code, f2.votes_amount
  FROM (SELECT CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END AS pc,
               CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END AS contest_code,
               candidate_name, party_code, votes_amount FROM vote_returns) f2
  LEFT JOIN d ON f2.pc = d.cp
), totals AS (
  SELECT contest_code, candidate_name, party_code,
         CAST(coalesce(sum(votes_amount), 0) AS BIGINT) AS votes
  FROM joined WHERE substr(contest_code, 1, 3) IN ('003', '011')
  GROUP BY contest_code, candidate_name, party_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contest_code
                               ORDER BY votes DESC, candidate_name ASC NULLS LAST, party_code ASC NULLS LAST) AS rank,
         sum(votes) OVER (PARTITION BY contest_code) AS t
  FROM totals
)
SELECT contest_code, candidate_name, coalesce(party_code, '') AS party, votes,
       CASE WHEN t > 0 THEN floor(votes::DOUBLE / t * 1000 + 0.5) / 10 ELSE 0.0 END AS percentage
FROM ranked WHERE rank = 1
