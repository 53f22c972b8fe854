-- The feed with padded codes and the reception time parsed from either layout.
SELECT CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END AS precinct_code, CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END AS contest_code,
       candidate_name, party_code, votes_amount, totalization_order, number_voters,
       under_votes, over_votes,
       coalesce(try_strptime(reception_date, '%m-%d-%Y:%H:%M:%S'),
                try_strptime(reception_date, '%Y-%m-%d %H:%M:%S')) AS reception_time,
       upload_file, batch_id
FROM vote_returns
