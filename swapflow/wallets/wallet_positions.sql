-- uses: complete_trades
SELECT signing_wallet, coin,
       count(*) FILTER (direction = 'B') AS buys, count(*) FILTER (direction = 'S') AS sells,
       sum(if(direction = 'B', tokens, 0))::DECIMAL(38, 0) AS tokens_bought,
       sum(if(direction = 'S', tokens, 0))::DECIMAL(38, 0) AS tokens_sold,
       sum(if(direction = 'B', cash, 0))::DECIMAL(38, 0) AS lamports_spent,
       sum(if(direction = 'S', cash, 0))::DECIMAL(38, 0) AS lamports_received,
       tokens_bought - tokens_sold AS token_balance,
       lamports_received - lamports_spent AS net_lamports,
       min(block_time) AS first_trade, max(block_time) AS last_trade
FROM complete_trades
GROUP BY 1, 2
