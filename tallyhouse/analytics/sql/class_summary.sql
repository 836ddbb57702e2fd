-- uses: classified
SELECT coalesce(c.platform, 'all') AS platform, coalesce(c.class_code, 'all') AS class_code,
       coalesce(c.subtag, 'all') AS subtag, count(*) AS row_count,
       count(DISTINCT (c.platform, order_id)) AS order_count,
       sum(abs(difference)) AS abs_amount, sum(difference) AS net_amount
FROM classified c
GROUP BY CUBE (c.platform, (c.class_code, c.subtag))
HAVING count(*) > 0
