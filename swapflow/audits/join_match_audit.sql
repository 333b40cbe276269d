-- uses: trade_dedup, swap_normalize
SELECT block_time::DATE AS block_date_utc,
       CASE WHEN m = 0 THEN 'trade_only' WHEN direction IS NULL THEN 'swap_unusable'
            WHEN n = 0 THEN 'swap_only' WHEN n * m = 1 THEN 'one_to_one' ELSE 'fan_out' END AS kind,
       sum(n)::BIGINT AS trades, sum(m)::BIGINT AS swaps,
       sum(n * greatest(m, 1))::BIGINT AS joined_rows
FROM (
    SELECT block_time, direction, sum(is_trade) AS n, sum(1 - is_trade) AS m
    FROM (SELECT signature, block_time, coin, direction, 1 AS is_trade FROM trade_dedup
          UNION ALL
          SELECT signature, block_time, coin, direction, 0 FROM swap_normalize)
    GROUP BY signature, block_time, coin, direction, if(direction IS NULL, is_trade, NULL)
)
GROUP BY 1, 2
