-- Every feed row with the year and election of its batch.
SELECT v.precinct_code, v.contest_code, v.candidate_name, v.party_code, v.votes_amount, v.totalization_order, v.number_voters, v.under_votes, v.over_votes, v.reception_date, v.upload_file, v.batch_id,
       CAST(year(b.created_at) AS INTEGER) AS year, b.election_id
FROM vote_returns v LEFT JOIN upload_batches b USING (batch_id)
