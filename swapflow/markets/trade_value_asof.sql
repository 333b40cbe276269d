-- uses: trade_dedup, price_load
SELECT signature, block_time, coin, lamports, if(fresh, minute_utc, NULL) AS price_minute,
       if(fresh, known_price, NULL) AS sol_price, abs(lamports / 1e9) * sol_price AS usdt_amount
FROM (
    SELECT *, minute_utc >= own_minute - INTERVAL 60 MINUTE AS fresh
    FROM (SELECT *, date_trunc('minute', block_time) AS own_minute FROM trade_dedup)
    ASOF LEFT JOIN (SELECT minute_utc, sol_price AS known_price FROM price_load
                    WHERE sol_price IS NOT NULL) ON own_minute > minute_utc
)
