-- uses: mev_flags, price_load
SELECT block_time, signature, signing_wallet, coin, market_id, slot, tx_idx, direction,
       abs(coin_amount / 1e6) AS coin_amount,
       abs(lamports / 1e9) AS sol_amount,
       try(abs(provided_gas_fee)) AS provided_gas_fee,
       try(abs(provided_gas_limit)) AS provided_gas_limit,
       abs(fee / 1e9) AS fee,
       try(abs(consumed_gas)) AS consumed_gas,
       token_before / 1e6 AS quote_pool_balance_before,
       token_after / 1e6 AS quote_pool_balance_after,
       native_before / 1e9 AS base_pool_balance_before,
       native_after / 1e9 AS base_pool_balance_after,
       base_pool_balance_before / nullif(quote_pool_balance_before, 0) AS price_before_deal,
       base_pool_balance_after / nullif(quote_pool_balance_after, 0) AS price_after_deal,
       price_after_deal / nullif(price_before_deal, 0) - 1 AS slippage_perc,
       sol_price,
       sol_amount * sol_price AS usdt_amount,
       base_pool_balance_before * sol_price
           + quote_pool_balance_before * price_before_deal * sol_price AS liquidity_before,
       base_pool_balance_after * sol_price
           + quote_pool_balance_after * price_after_deal * sol_price AS liquidity_after,
       mev_transactio_flg, mev_victim_flg, mev_type
FROM mev_flags
LEFT JOIN price_load ON minute_utc = date_trunc('minute', block_time)
