-- uses: trade_dedup, swap_normalize
SELECT t.* EXCLUDE (copies, first_ingested_at, last_ingested_at),
       s.market_id, s.native_before, s.native_after, s.token_before, s.token_after
FROM trade_dedup t
LEFT JOIN swap_normalize s USING (signature, block_time, coin, direction)
