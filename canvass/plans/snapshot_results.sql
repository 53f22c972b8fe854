-- National totals as of the latest completed batch, completed batches only.
WITH chosen AS (
  SELECT created_at, batch_id FROM upload_batches WHERE status = 'completed'
  ORDER BY created_at DESC, batch_id DESC LIMIT 1
), eligible AS (
  SELECT b.* FROM upload_batches b, chosen c
  WHERE b.status = 'completed'
    AND (b.created_at < c.created_at OR (b.created_at = c.created_at AND b.batch_id <= c.batch_id))
), rows0 AS (
  SELECT * FROM vote_returns WHERE batch_id IN (SELECT batch_id FROM eligible)
), arrived AS (
  SELECT a.batch_id, a.upload_file, b.created_at
  FROM (SELECT DISTINCT batch_id, upload_file FROM rows0) a LEFT JOIN eligible b USING (batch_id)
), firsts AS (
  SELECT batch_id FROM (
    SELECT batch_id, row_number() OVER (PARTITION BY upload_file ORDER BY created_at, batch_id) AS rn
    FROM arrived) WHERE rn = 1
), dedup AS (
  SELECT * FROM rows0 WHERE batch_id IN (SELECT batch_id FROM firsts)
), pairs AS (
  SELECT p.m, p.batch_id, b.created_at
  FROM (SELECT DISTINCT CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END AS m, batch_id FROM dedup) p LEFT JOIN eligible b USING (batch_id)
), newest AS (
  SELECT m, batch_id FROM (
    SELECT m, batch_id, row_number() OVER (PARTITION BY m ORDER BY created_at DESC, batch_id DESC) AS rn
    FROM pairs) WHERE rn = 1
), kept AS (
  SELECT d.* FROM dedup d JOIN newest n ON CASE WHEN length(d.precinct_code) < 8 THEN lpad(d.precinct_code, 8, '0') ELSE d.precinct_code END = n.m AND d.batch_id = n.batch_id
)
SELECT CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END AS contest_code, candidate_name, party_code,
       CAST(sum(votes_amount) AS BIGINT) AS total_votes
FROM kept GROUP BY CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END, candidate_name, party_code
