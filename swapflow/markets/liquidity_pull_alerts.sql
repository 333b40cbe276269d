-- uses: swap_normalize
SELECT *, 1 - lamports_after / lamports_before AS drop_share
FROM (
    SELECT market_id, block_time, min(coin) AS coin, lag(block_time) OVER in_order AS previous_time,
           lag(min(native_after)) OVER in_order AS lamports_before,
           max(native_before) AS lamports_after
    FROM swap_normalize
    WHERE direction IS NOT NULL AND native_before > 0 AND native_after > 0
    GROUP BY market_id, block_time
    WINDOW in_order AS (PARTITION BY market_id ORDER BY block_time)
)
WHERE lamports_before >= 10000000000 AND lamports_after::HUGEINT * 5 <= lamports_before
