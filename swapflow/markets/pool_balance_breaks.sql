-- uses: trade_swap_join
SELECT market_id, count(*) AS steps, count(*) FILTER (jump <> 0 OR token_jump <> 0) AS breaks,
       sum(greatest(jump, 0))::DECIMAL(38, 0) AS lamports_added,
       sum(greatest(-jump, 0))::DECIMAL(38, 0) AS lamports_removed,
       min(slot) FILTER (jump <> 0 OR token_jump <> 0) AS first_break_slot
FROM (
    SELECT *, native_before::HUGEINT - lag(native_after) OVER in_order AS jump,
           token_before::HUGEINT - lag(token_after) OVER in_order AS token_jump
    FROM (SELECT DISTINCT market_id, slot, tx_idx,
                 native_before, native_after, token_before, token_after
          FROM trade_swap_join)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY market_id
        ORDER BY slot, tx_idx, native_before, native_after, token_before, token_after)
)
GROUP BY market_id
