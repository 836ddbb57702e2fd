-- uses: reconcile_shops, worst_orders
SELECT * EXCLUDE (missing_text, orphan_text, gap_text, total_text),
       regexp_replace(round_even(COLUMNS('_text$'), 2)::DECIMAL(38, 2)::VARCHAR, '0$', '')
FROM (
    SELECT r.*, missing_amount AS missing_text, orphan_amount AS orphan_text,
           abs(p.difference) AS gap_text, p.total AS total_text, p.platform AS pending_platform,
           coalesce(p.order_id, 'nan') AS pending_id, coalesce(m.order_id, 'nan') AS missing_id
    FROM reconcile_shops r
    LEFT JOIN worst_orders p ON p.shop_id = r.shop_id AND p.class_code = 'pending'
    LEFT JOIN worst_orders m ON m.shop_id = r.shop_id AND m.class_code = 'missing'
)
