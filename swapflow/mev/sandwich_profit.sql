-- uses: sandwich_gains, price_load
SELECT market_id, slot, block_time, tx_idx, attacker, mev_type,
       gross::DECIMAL(38, 0) AS gross_lamports, kept::DECIMAL(38, 0) AS tokens_left,
       fees::DECIMAL(38, 0) AS fee_lamports, net::DECIMAL(38, 0) AS net_lamports,
       net / 1e9 * sol_price AS net_usdt
FROM sandwich_gains
LEFT JOIN price_load ON minute_utc = date_trunc('minute', block_time)
