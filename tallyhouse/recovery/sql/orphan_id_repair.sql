-- uses: orphans, unpaid
WITH plain AS (
    SELECT order_id,
           ltrim(upper(regexp_replace(array_to_string(
               [if(unicode(c) BETWEEN 65281 AND 65374, chr(greatest(unicode(c) - 65248, 1)), c)
                FOR c IN regexp_extract_all(order_id, '(?s).')], ''), '[^A-Za-z0-9]', '', 'g')), '0')
               AS plain_id
    FROM (SELECT order_id FROM orphans UNION SELECT order_id FROM unpaid)
)
SELECT settlement_row, platform, order_row, l.order_id AS ledger_order_id, o.order_id, plain_id,
       (expected_net - settled_amount)::DECIMAL(20, 4) AS difference,
       count(*) OVER (PARTITION BY settlement_row) AS candidate_count
FROM (FROM orphans JOIN plain USING (order_id)) l
JOIN (FROM unpaid JOIN plain USING (order_id)) o USING (shop_id, plain_id)
WHERE plain_id <> ''
