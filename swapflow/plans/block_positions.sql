-- uses: trade_swap_join
SELECT *, row_number() OVER (
    PARTITION BY market_id, slot, block_time
    ORDER BY tx_idx, signature, signing_wallet, coin, direction NULLS FIRST,
             coin_amount NULLS FIRST, lamports NULLS FIRST, provided_gas_fee NULLS FIRST,
             provided_gas_limit NULLS FIRST, fee NULLS FIRST, consumed_gas NULLS FIRST,
             native_before NULLS FIRST, native_after NULLS FIRST,
             token_before NULLS FIRST, token_after NULLS FIRST) AS place
FROM trade_swap_join
