-- uses: trade_swap_join
SELECT market_id, block_time::DATE AS block_date_utc, count(*) AS steps,
       sum(fee) / 1e9 AS fee_sol, sum(fee / 2 / native_before) AS fee_yield,
       last(native_after / token_after ORDER BY place)
           / first(native_before / token_before ORDER BY place) AS price_ratio,
       2 * sqrt(price_ratio) / (1 + price_ratio) AS value_vs_hold,
       value_vs_hold * (1 + fee_yield) AS net_vs_hold
FROM (
    SELECT DISTINCT market_id, block_time, native_before, native_after, token_before, token_after,
           0.0025 * abs(native_after - native_before)::DOUBLE AS fee,
           (block_time, slot, tx_idx, native_before, native_after, token_before, token_after)
               AS place
    FROM trade_swap_join
    WHERE native_before > 0 AND native_after > 0 AND token_before > 0 AND token_after > 0
)
GROUP BY 1, 2
