-- uses: shop_classified
SELECT shop_id, shop_threshold AS threshold, count(*) AS row_count,
       count(*) FILTER (class_code = 'matched') AS matched_count,
       count(*) FILTER (class_code = 'fee') AS fee_count,
       count(*) FILTER (class_code = 'pending') AS pending_count,
       count(*) FILTER (class_code = 'missing') AS missing_count,
       count(*) FILTER (abs(difference) > shop_threshold) AS anomaly_count,
       coalesce(max(orphan_rows), 0) AS orphan_count,
       coalesce(sum(abs(difference)) FILTER (class_code = 'missing'), 0) AS missing_amount,
       coalesce(max(orphan_money), 0) AS orphan_amount,
       max(difference) AS max_difference, min(difference) AS min_difference
FROM shop_classified
LEFT JOIN (
    SELECT l.shop_id, count(*) AS orphan_rows, sum(settled_amount) AS orphan_money
    FROM ledger l
    ANTI JOIN lines o ON l.shop_id = o.shop_id AND l.order_id IS NOT DISTINCT FROM o.order_id
    GROUP BY ALL
) USING (shop_id)
GROUP BY ALL
