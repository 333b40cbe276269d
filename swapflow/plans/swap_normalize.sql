-- uses: swap_sides
SELECT DISTINCT signature, block_time, market_id, coin,
       CASE WHEN base_native THEN CASE direction WHEN 'B' THEN 'S' WHEN 'S' THEN 'B' END
            WHEN quote_native AND direction IN ('B', 'S') THEN direction END AS direction,
       if(base_native, base_pool_balance_before, quote_pool_balance_before) AS native_before,
       if(base_native, base_pool_balance_after, quote_pool_balance_after) AS native_after,
       if(base_native, quote_pool_balance_before, base_pool_balance_before) AS token_before,
       if(base_native, quote_pool_balance_after, base_pool_balance_after) AS token_after
FROM swap_sides
