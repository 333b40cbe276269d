SELECT *,
       base_coin = 'So11111111111111111111111111111111111111112' AS base_native,
       quote_coin = 'So11111111111111111111111111111111111111112' AS quote_native,
       if(base_native, quote_coin, base_coin) AS coin
FROM swaps
