-- uses: enclosed_trades
SELECT front.signing_wallet AS front_wallet, back.signing_wallet AS back_wallet,
       count(*) AS sandwiches, count(DISTINCT market_id) AS markets,
       count(DISTINCT signing_wallet) AS victims,
       min(block_time) AS first_seen, max(block_time) AS last_seen
FROM enclosed_trades
WHERE list_unique([front.signing_wallet, signing_wallet, back.signing_wallet]) = 3
  AND abs(front.coin_amount::HUGEINT) = abs(back.coin_amount::HUGEINT) AND front.coin_amount <> 0
GROUP BY 1, 2
