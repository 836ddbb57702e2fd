-- uses: lines
WITH RECURSIVE members AS (
    SELECT DISTINCT platform, order_id, payout_id
    FROM lines
    WHERE order_id IS NOT NULL AND payout_id IS NOT NULL
),
links AS (
    SELECT DISTINCT platform, a.payout_id, b.payout_id AS neighbour
    FROM members a JOIN members b USING (platform, order_id)
),
reach AS (
    SELECT platform, payout_id, neighbour AS reached FROM links
    UNION
    SELECT r.platform, r.payout_id, l.neighbour
    FROM reach r JOIN links l ON l.platform = r.platform AND l.payout_id = r.reached
),
grouped AS (SELECT platform, payout_id, min(reached) AS group_id FROM reach GROUP BY ALL)
SELECT *
FROM grouped
JOIN (
    SELECT platform, group_id, count(DISTINCT payout_id) AS payout_count,
           count(DISTINCT order_id) AS order_count
    FROM grouped JOIN members USING (platform, payout_id)
    GROUP BY ALL
) USING (platform, group_id)
