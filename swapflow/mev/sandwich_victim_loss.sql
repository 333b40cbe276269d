-- uses: sandwiched_trades
SELECT market_id, slot, block_time, tx_idx, victim, mev_type,
       if(paid > 0 AND got > 0 AND x > 0 AND y > 0,
          y * 0.9975 * paid / (x + 0.9975 * paid), NULL) AS fair_output,
       1 - got / fair_output AS loss_share,
       loss_share * if(mev_type = 'B', paid, fair_output) / 1e9 AS loss_sol
FROM (
    SELECT *,
           abs(if(mev_type = 'B', lamports, coin_amount)::DOUBLE) AS paid,
           abs(if(mev_type = 'B', coin_amount, lamports)::DOUBLE) AS got,
           if(mev_type = 'B', front.native_before, front.token_before)::DOUBLE AS x,
           if(mev_type = 'B', front.token_before, front.native_before)::DOUBLE AS y
    FROM sandwiched_trades
)
