-- uses: trade_swap_join
SELECT len(native_before::VARCHAR)::INTEGER AS depth_digits, direction, count(*) AS row_count,
       avg(moved) AS mean_move,
       list(moved ORDER BY moved)[(count(*) * 50 + 99) // 100] AS p50_move,
       list(moved ORDER BY moved)[(count(*) * 90 + 99) // 100] AS p90_move,
       list(moved ORDER BY moved)[(count(*) * 99 + 99) // 100] AS p99_move,
       max(moved) AS max_move
FROM (SELECT *, abs((native_after / token_after) / (native_before / token_before) - 1) AS moved
      FROM trade_swap_join
      WHERE native_before > 0 AND native_after > 0 AND token_before > 0 AND token_after > 0)
GROUP BY 1, 2
