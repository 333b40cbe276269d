-- uses: coin_times
SELECT coin, seen_time AS token_first_trade_time_utc, seen_time::DATE AS token_first_trade_dt
FROM coin_times
WHERE listed_time IS NULL
