-- The rows of the run at 2025-02-20 15:10:07.
-- uses: enriched_rows
-- only rows where: ingested_at <= '2025-02-20 15:10:07' AND block_time::DATE = '2025-02-20'
SELECT * FROM enriched_rows
WHERE block_time_utc >= '2025-02-20 15:00:00' AND block_time_utc < '2025-02-20 15:05:00'
