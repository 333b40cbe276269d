-- uses: trade_dedup
-- only rows where: ingested_at <= time_bucket(INTERVAL 5 MINUTE, block_time) + INTERVAL 10 MINUTE
SELECT coin, time_bucket(INTERVAL 5 MINUTE, block_time) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS trades,
       sum(if(direction = 'B', abs(lamports::HUGEINT), 0))::DECIMAL(38, 0) AS buy_lamports,
       sum(if(direction = 'S', abs(lamports::HUGEINT), 0))::DECIMAL(38, 0) AS sell_lamports
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM trade_dedup)
WHERE direction IN ('B', 'S') AND lamports IS NOT NULL
GROUP BY coin, window_start
