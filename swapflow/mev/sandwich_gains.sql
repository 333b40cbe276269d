-- uses: sandwiched_trades
SELECT *,
       abs(selling.lamports::HUGEINT) - abs(buying.lamports::HUGEINT) AS gross,
       abs(buying.coin_amount::HUGEINT) - abs(selling.coin_amount::HUGEINT) AS kept,
       coalesce(abs(front.fee::HUGEINT), 0) + coalesce(abs(back.fee::HUGEINT), 0) AS fees,
       gross - fees AS net
FROM sandwiched_trades
