-- uses: on_time_enriched_rows, coin_times, first_trades_replay
SELECT * EXCLUDE (known)
         REPLACE (known::DATE AS token_first_trade_dt, known AS token_first_trade_time_utc)
FROM (
    SELECT e.*, coalesce(listed_time, r.token_first_trade_time_utc) AS known
    FROM on_time_enriched_rows e
    LEFT JOIN coin_times USING (coin)
    LEFT JOIN first_trades_replay r
        ON r.coin = e.coin
       AND registered_at <= time_bucket(INTERVAL 5 MINUTE, block_time_utc) + INTERVAL 10 MINUTE
)
