-- uses: trade_swap_join, sandwiched_trades
SELECT victim, count(*) AS hits, row_count, count(*) / row_count AS hit_share,
       coalesce(sum(abs(lamports::HUGEINT)), 0)::DECIMAL(38, 0) AS hit_lamports,
       count(DISTINCT attacker) AS attackers,
       first(attacker ORDER BY by_attacker DESC, attacker) AS top_attacker,
       max(block_time) AS last_hit
FROM (SELECT *, count(*) OVER (PARTITION BY victim, attacker) AS by_attacker FROM sandwiched_trades)
JOIN (SELECT signing_wallet AS victim, count(*) AS row_count FROM trade_swap_join GROUP BY 1)
    USING (victim)
GROUP BY victim, row_count
