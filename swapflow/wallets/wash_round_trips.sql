-- uses: complete_trades
SELECT coin, count(*) FILTER (washed) AS round_trips,
       count(DISTINCT signing_wallet) FILTER (washed) AS wallets,
       (sum(cash + sale.cash) FILTER (washed))::DECIMAL(38, 0) AS wash_lamports,
       sum(cash)::DECIMAL(38, 0) AS total_lamports,
       wash_lamports::DOUBLE / nullif(total_lamports, 0)::DOUBLE AS wash_share
FROM (
    SELECT *, direction = 'B' AND sale.direction = 'S' AND sale.slot > slot
              AND sale.block_time BETWEEN block_time AND block_time + INTERVAL 60 SECOND
              AND tokens > 0 AND abs(sale.tokens - tokens) * 100 <= tokens AS washed
    FROM (SELECT *, lead(t) OVER (
              PARTITION BY signing_wallet, coin
              ORDER BY slot, tx_idx, direction, block_time, coin_amount, lamports) AS sale
          FROM complete_trades t)
)
GROUP BY coin
HAVING round_trips > 0
