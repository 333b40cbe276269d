SELECT DISTINCT signature, block_time,
       block_time::DATE AS block_date_utc,
       date_trunc('minute', block_time) AS minute_utc,
       block_time + INTERVAL 3 HOUR AS block_time_gtm3,
       block_time_gtm3::DATE AS block_date_gtm3,
       strftime(block_time, '%Y-%m-%d %H:%M:%S') AS time_utc_text,
       strftime(block_time_gtm3, '%Y-%m-%d %H:%M:%S') AS time_gtm3_text
FROM trades
