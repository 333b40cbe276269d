-- uses: coin_times
SELECT coin, least(listed_time, seen_time) AS token_first_trade_time_utc,
       token_first_trade_time_utc::DATE AS token_first_trade_dt,
       CASE WHEN listed_time IS NULL THEN 'inserted'
            WHEN seen_time < listed_time THEN 'corrected' ELSE 'kept' END AS outcome,
       listed_rows
FROM coin_times
