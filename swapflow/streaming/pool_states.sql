-- uses: swap_normalize
SELECT market_id, coin, block_time, signature, native_after, token_after,
       native_after / 1e3 / token_after AS price_sol
FROM swap_normalize
WHERE direction IS NOT NULL AND native_after > 0 AND token_after > 0
QUALIFY row_number() OVER (
    PARTITION BY market_id
    ORDER BY (block_time, signature, native_after, token_after, coin) DESC) = 1
