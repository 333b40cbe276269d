-- Without transaction_id, whose spelling is free.
-- uses: on_time_enriched_rows
SELECT * EXCLUDE (known)
         REPLACE (known::DATE AS token_first_trade_dt, known AS token_first_trade_time_utc)
FROM (
    SELECT *, CASE WHEN token_first_trade_time_utc <= block_time_utc
                        OR coin IN (SELECT coin FROM first_trades)
                   THEN token_first_trade_time_utc END AS known
    FROM on_time_enriched_rows
)
