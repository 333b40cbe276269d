-- uses: sandwiched_trades
SELECT market_id, slot, block_time, own.tx_idx AS tx_idx, leg, own.signature AS signature, attacker,
       own.direction AS direction, mev_type,
       count(*) OVER (PARTITION BY market_id, slot, block_time, own.place) = 2 AS dual_role
FROM (SELECT *, 'front' AS leg, front AS own FROM sandwiched_trades
      UNION ALL
      SELECT *, 'back', back FROM sandwiched_trades)
