-- uses: swap_sides, coin_times
SELECT coin, min(block_time) AS token_first_trade_time_utc,
       min(block_time)::DATE AS token_first_trade_dt, run AS registered_at,
       seen_time < min(block_time) AS missed_earlier
FROM (SELECT *, unnest(generate_series(block_time::DATE + INTERVAL 10 MINUTE,
                                       block_time::DATE + INTERVAL 1445 MINUTE,
                                       INTERVAL 5 MINUTE)) AS run
      FROM swap_sides JOIN coin_times USING (coin)
      WHERE listed_time IS NULL)
WHERE ingested_at <= run
GROUP BY coin, seen_time, run
QUALIFY run = min(run) OVER (PARTITION BY coin)
