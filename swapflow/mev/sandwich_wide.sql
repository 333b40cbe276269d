-- uses: trade_swap_join
WITH pool_events AS (
    SELECT DISTINCT market_id, slot, tx_idx, signing_wallet, direction
    FROM trade_swap_join WHERE market_id IS NOT NULL
), fronts AS (
    SELECT market_id, slot, f.tx_idx AS front_tx_idx, signing_wallet AS attacker,
           f.direction AS mev_type, min(b.tx_idx) AS back_tx_idx
    FROM pool_events f JOIN pool_events b USING (market_id, slot, signing_wallet)
    WHERE b.tx_idx > f.tx_idx
    GROUP BY 1, 2, 3, 4, 5
    HAVING min(b.tx_idx) = min(b.tx_idx) FILTER (b.direction <> f.direction)
)
SELECT fronts.*, count(*) AS victims, back_tx_idx::HUGEINT - front_tx_idx = 2 AS adjacent
FROM fronts JOIN pool_events v USING (market_id, slot)
WHERE v.signing_wallet <> attacker AND v.direction = mev_type
  AND v.tx_idx > front_tx_idx AND v.tx_idx < back_tx_idx
GROUP BY ALL
