-- uses: trade_swap_join, sandwich_detect
SELECT market_id, row_count, coalesce(sum(n), 0)::BIGINT AS sandwiches,
       coalesce(sum(buys), 0)::BIGINT AS buy_sandwiches, count(attacker) AS attackers,
       sandwiches / row_count AS victim_rate,
       first(attacker ORDER BY n DESC, attacker) AS top_attacker,
       sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM (SELECT market_id, count(*) AS row_count FROM trade_swap_join
      WHERE market_id IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT market_id, attacker, count(*) AS n, count(*) FILTER (mev_type = 'B') AS buys
           FROM sandwich_detect GROUP BY 1, 2) USING (market_id)
GROUP BY market_id, row_count
