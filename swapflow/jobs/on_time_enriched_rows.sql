-- uses: enriched_rows
-- only rows where: ingested_at <= time_bucket(INTERVAL 5 MINUTE, block_time) + INTERVAL 10 MINUTE
SELECT * FROM enriched_rows
