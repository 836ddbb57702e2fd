-- uses: orphans, unpaid
SELECT settlement_row, platform, order_row, a AS ledger_order_id, b AS order_id, difference
FROM (
    SELECT settlement_row, platform, order_row, l.order_id AS a, o.order_id AS b,
           (expected_net - settled_amount)::DECIMAL(20, 4) AS difference
    FROM orphans l JOIN unpaid o USING (shop_id)
    WHERE abs(difference) <= 2 AND a <> b AND abs(length(a) - length(b)) <= 1
)
WHERE list_bool_or([
    left(a, i) = left(b, i) AND (
        substr(a, i + 2) IN (substr(b, i + 2), substr(b, i + 1)) OR substr(a, i + 1) = substr(b, i + 2)
    )
    FOR i IN range(greatest(length(a), length(b)))
])
