WITH RECURSIVE buys AS (
    SELECT DISTINCT signing_wallet, coin, slot FROM trades WHERE direction = 'B'
), linked AS (
    SELECT x.signing_wallet AS a, y.signing_wallet AS b
    FROM buys x JOIN buys y USING (coin, slot)
    WHERE a <> b
    GROUP BY a, b
    HAVING count(DISTINCT coin) >= 3
), reach AS (
    SELECT a, a AS b FROM linked
    UNION
    SELECT reach.a, linked.b FROM reach JOIN linked ON linked.a = reach.b
)
SELECT a AS signing_wallet, min(b) AS ring_id, count(DISTINCT b) AS ring_size,
       (SELECT count(*) FROM linked WHERE linked.a = reach.a) AS links
FROM reach
GROUP BY a
