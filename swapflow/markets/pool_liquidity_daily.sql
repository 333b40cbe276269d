-- uses: trade_swap_join, price_load
SELECT market_id, block_date_utc, native_after, token_after,
       (block_date_utc - block_time::DATE)::INTEGER AS idle_days,
       native_after / 1e3 / token_after AS price_sol,
       native_after / 1e9 * 2 * closing_price AS liquidity_usdt
FROM (SELECT DISTINCT block_time::DATE AS block_date_utc FROM trades)
LEFT JOIN (SELECT minute_utc::DATE AS block_date_utc,
                  arg_max(sol_price, minute_utc) AS closing_price
           FROM price_load WHERE sol_price IS NOT NULL GROUP BY 1) USING (block_date_utc)
JOIN trade_swap_join ON block_time::DATE <= block_date_utc
WHERE native_after > 0 AND token_after > 0
QUALIFY row_number() OVER (
    PARTITION BY market_id, block_date_utc
    ORDER BY (block_time, slot, tx_idx, native_after, token_after) DESC) = 1
