-- Every import batch with the number of feed rows it brought.
SELECT b.batch_id, b.upload_file, b.status, b.created_at, CAST(coalesce(r.n, 0) AS BIGINT) AS records
FROM upload_batches b LEFT JOIN (SELECT batch_id, count(*) AS n FROM vote_returns GROUP BY batch_id) r
  USING (batch_id)
