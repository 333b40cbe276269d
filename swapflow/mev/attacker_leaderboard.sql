-- uses: sandwich_gains
SELECT attacker, count(*) AS sandwiches, count(DISTINCT victim) AS victims,
       count(DISTINCT market_id) AS markets,
       min(block_time) AS first_seen, max(block_time) AS last_seen,
       coalesce(sum(net), 0)::DECIMAL(38, 0) AS net_lamports, count(*) FILTER (net > 0) AS wins,
       rank() OVER (ORDER BY coalesce(sum(net), 0) DESC) AS profit_rank
FROM sandwich_gains
GROUP BY attacker
