-- uses: complete_trades
SELECT signature, signing_wallet, coin, min(block_time) AS block_time, count(*) AS legs,
       sum(if(direction = 'B', tokens, 0))::DECIMAL(38, 0) AS tokens_bought,
       sum(if(direction = 'S', tokens, 0))::DECIMAL(38, 0) AS tokens_sold,
       sum(if(direction = 'S', cash, -cash))::DECIMAL(38, 0) AS gross_lamports,
       (gross_lamports - coalesce(max(abs(fee::HUGEINT)), 0))::DECIMAL(38, 0) AS net_lamports
FROM complete_trades
GROUP BY 1, 2, 3
HAVING tokens_bought > 0 AND tokens_sold > 0
   AND abs(tokens_bought - tokens_sold) * 100 <= tokens_bought
