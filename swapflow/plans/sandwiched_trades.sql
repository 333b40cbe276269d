-- uses: enclosed_trades
SELECT *, direction AS mev_type, front.signing_wallet AS attacker, signing_wallet AS victim,
       if(direction = 'B', front, back) AS buying, if(direction = 'B', back, front) AS selling
FROM enclosed_trades
WHERE front.signing_wallet = back.signing_wallet AND front.signing_wallet <> signing_wallet
