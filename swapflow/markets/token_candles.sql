-- uses: trade_dedup
SELECT coin, time_bucket(INTERVAL 5 MINUTE, block_time) AS slice_start,
       first(price ORDER BY slot, tx_idx, price) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY slot, tx_idx, price) AS close_price,
       sum(sol) / sum(tokens) AS vwap, sum(sol) AS sol_volume, count(*) AS trades,
       count(*) FILTER (direction = 'B') AS buys
FROM (SELECT *, abs(lamports / 1e9) AS sol, abs(coin_amount / 1e6) AS tokens, sol / tokens AS price
      FROM trade_dedup WHERE coin_amount <> 0 AND lamports <> 0)
GROUP BY 1, 2
