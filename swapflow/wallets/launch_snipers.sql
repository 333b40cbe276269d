-- uses: trade_dedup, first_trades_append
SELECT signing_wallet, sum(n)::BIGINT AS snipes, count(*) AS coins,
       coalesce(sum(spent), 0)::DECIMAL(38, 0) AS lamports,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM trades t
           WHERE t.signing_wallet = s.signing_wallet AND t.coin = s.coin AND t.direction = 'S'
             AND t.block_time > first_snipe AND t.block_time <= launch + INTERVAL 600 SECOND
       )) AS coins_flipped
FROM (
    SELECT signing_wallet, coin, token_first_trade_time_utc AS launch, count(*) AS n,
           sum(abs(lamports::HUGEINT)) AS spent, min(block_time) AS first_snipe
    FROM trade_dedup JOIN first_trades_append USING (coin)
    WHERE direction = 'B' AND block_time BETWEEN launch AND launch + INTERVAL 5 SECOND
    GROUP BY 1, 2, 3
) s
GROUP BY signing_wallet
