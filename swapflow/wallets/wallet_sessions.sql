-- uses: trade_dedup
SELECT signing_wallet, min(block_time) AS session_start, max(block_time) AS session_end,
       count(*) AS trades, count(DISTINCT coin) AS coins,
       coalesce(sum(abs(lamports::HUGEINT)), 0)::DECIMAL(38, 0) AS lamports
FROM (
    SELECT *, count(*) FILTER (rested) OVER (PARTITION BY signing_wallet ORDER BY block_time) AS nth
    FROM (SELECT *, block_time - INTERVAL 1800 SECOND > lag(block_time) OVER (
              PARTITION BY signing_wallet ORDER BY block_time) AS rested
          FROM trade_dedup)
)
GROUP BY signing_wallet, nth
