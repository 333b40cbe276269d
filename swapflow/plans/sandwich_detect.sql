-- uses: sandwiched_trades
SELECT market_id, slot, block_time, tx_idx, coin, mev_type, attacker, victim,
       front.signature AS front_signature, signature AS victim_signature,
       back.signature AS back_signature
FROM sandwiched_trades
