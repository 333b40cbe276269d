-- uses: trade_swap_join
SELECT * EXCLUDE (misfit), count(market_id) OVER trade AS candidates,
       coalesce(misfit = 0, false) AS amounts_agree
FROM (
    SELECT *, abs(abs(token_after::HUGEINT - token_before) - abs(coin_amount::HUGEINT))
              + abs(abs(native_after::HUGEINT - native_before) - abs(lamports::HUGEINT)) AS misfit
    FROM trade_swap_join
)
WINDOW trade AS (
    PARTITION BY signature, block_time, signing_wallet, coin, slot, tx_idx, direction, coin_amount,
                 lamports, provided_gas_fee, provided_gas_limit, fee, consumed_gas)
QUALIFY 1 = row_number() OVER (
    trade ORDER BY misfit NULLS LAST, market_id, native_before NULLS FIRST,
                   native_after NULLS FIRST, token_before NULLS FIRST, token_after NULLS FIRST)
