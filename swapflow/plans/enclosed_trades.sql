-- uses: block_positions
SELECT v.*, f AS front, b AS back
FROM block_positions v
JOIN block_positions f USING (market_id, slot, block_time)
JOIN block_positions b USING (market_id, slot, block_time)
WHERE f.place = v.place - 1 AND f.tx_idx = v.tx_idx::HUGEINT - 1 AND f.direction = v.direction
  AND b.place = v.place + 1 AND b.tx_idx = v.tx_idx::HUGEINT + 1 AND b.direction <> v.direction
