-- uses: classified, orphans
SELECT count(*) AS row_count,
       count(*) FILTER (class_code = 'matched') AS matched_count,
       count(*) FILTER (class_code = 'fee') AS fee_count,
       count(*) FILTER (class_code = 'pending') AS pending_count,
       count(*) FILTER (class_code = 'missing') AS missing_count,
       count(*) FILTER (abs(difference) > 2) AS anomaly_count,
       (SELECT count(*) FROM orphans) AS orphan_count,
       round_even(coalesce(sum(abs(difference)) FILTER (class_code = 'missing'), 0), 2)
           ::DECIMAL(38, 2) AS missing_amount,
       (SELECT round_even(coalesce(sum(settled_amount), 0), 2) FROM orphans)
           ::DECIMAL(38, 2) AS orphan_amount,
       round_even(coalesce(max(difference), 0), 2)::DECIMAL(20, 2) AS max_difference,
       round_even(coalesce(min(difference), 0), 2)::DECIMAL(20, 2) AS min_difference,
       (SELECT coalesce(string_agg(platform, '、' ORDER BY platform_rank), '')
        FROM (SELECT DISTINCT platform, platform_rank FROM classified)) AS platforms,
       (SELECT coalesce(string_agg(platform, '、' ORDER BY platform_rank), '')
        FROM (SELECT DISTINCT platform, platform_rank FROM classified WHERE NOT has_settlement))
           AS missing_platforms,
       first(order_id ORDER BY abs(difference) DESC, platform_rank, order_row)
           FILTER (class_code = 'missing') AS top_missing_order,
       first(order_id ORDER BY abs(difference) DESC, platform_rank, order_row)
           FILTER (class_code = 'pending') AS top_pending_order
FROM classified
