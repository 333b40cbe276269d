-- uses: trade_dedup
SELECT coin, coalesce(declared, 6) AS decimals, declared IS NULL AS assumed, count(*) AS trades,
       sum(abs(coin_amount::HUGEINT)) / pow(10, decimals) AS token_volume,
       sum(abs(lamports::HUGEINT)) / 1e9 AS sol_volume,
       sol_volume / nullif(token_volume, 0) AS avg_price_sol
FROM trade_dedup
LEFT JOIN (SELECT coin, min(decimals) AS declared FROM token_decimals
           WHERE decimals BETWEEN 0 AND 18 GROUP BY coin HAVING count(DISTINCT decimals) = 1)
    USING (coin)
WHERE coin_amount IS NOT NULL AND lamports IS NOT NULL
GROUP BY coin, declared
