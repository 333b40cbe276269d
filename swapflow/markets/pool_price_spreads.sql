-- uses: swap_normalize
SELECT coin, slice_start, count(*) AS pools,
       first(market_id ORDER BY price, market_id) AS cheapest_market_id, min(price) AS low_price,
       last(market_id ORDER BY price, market_id) AS dearest_market_id, max(price) AS high_price,
       high_price / low_price - 1 AS spread
FROM (
    SELECT coin, market_id, time_bucket(INTERVAL 5 MINUTE, block_time) AS slice_start,
           (native_after / 1e9) / (token_after / 1e6) AS price
    FROM swap_normalize
    WHERE direction IS NOT NULL AND native_after > 0 AND token_after > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY coin, market_id, slice_start ORDER BY block_time DESC, price DESC)
)
GROUP BY coin, slice_start
HAVING pools > 1
