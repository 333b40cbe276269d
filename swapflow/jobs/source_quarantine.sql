SELECT source_table, signature, block_time,
       CASE WHEN coalesce(direction, '') NOT IN ('B', 'S') THEN 'bad_direction'
            WHEN list_count(amounts) < len(amounts) THEN 'missing_value'
            WHEN list_contains(amounts, 0) THEN 'zero_value'
            WHEN source_table = 'swaps' AND list_min(amounts) < 0 THEN 'negative_balance'
       END AS reason,
       copies
FROM (
    SELECT 'trades' AS source_table, * EXCLUDE (ingested_at), [coin_amount, lamports] AS amounts,
           count(*) AS copies
    FROM trades GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'swaps' AS source_table, * EXCLUDE (ingested_at),
           [base_pool_balance_before, base_pool_balance_after,
            quote_pool_balance_before, quote_pool_balance_after] AS amounts,
           count(*) AS copies
    FROM swaps GROUP BY ALL
)
WHERE reason IS NOT NULL
