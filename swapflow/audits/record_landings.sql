SELECT source_table, block_time, landed, copies,
       landed > time_bucket(INTERVAL 5 MINUTE, block_time) + INTERVAL 10 MINUTE AS missed,
       (epoch_us(landed) - epoch_us(block_time)) / 1e6 AS delay
FROM (
    SELECT 'trades' AS source_table, * EXCLUDE (ingested_at), min(ingested_at) AS landed,
           count(*) AS copies
    FROM trades GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'swaps' AS source_table, * EXCLUDE (ingested_at), min(ingested_at) AS landed,
           count(*) AS copies
    FROM swaps GROUP BY ALL
)
