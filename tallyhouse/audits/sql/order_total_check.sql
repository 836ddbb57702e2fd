-- uses: lines
SELECT platform, order_id, total, lines_amount, total - lines_amount AS gap, line_count,
       repeated_lines
FROM (
    SELECT platform, order_id, arg_min(total, row_no) AS total,
           sum(item_total) + sum(shipping) + sum(tax) AS lines_amount, count(*) AS line_count,
           count(*) - count(DISTINCT (sku, item_total, shipping, tax)) AS repeated_lines
    FROM lines
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
WHERE abs(gap) > 0.01
