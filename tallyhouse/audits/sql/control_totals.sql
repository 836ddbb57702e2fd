-- uses: order_payments, orphans
SELECT (SELECT count(*) FROM lines) AS line_count,
       (SELECT count(*) FROM first_lines) AS order_count,
       (SELECT count(*) FROM ledger) AS ledger_count,
       (SELECT count(*) FROM classified) AS row_count,
       (SELECT count(*) FROM orphans) AS orphan_count,
       (SELECT coalesce(sum(expected_net), 0) FROM first_lines) AS expected_net,
       (SELECT coalesce(sum(settled_amount), 0) FROM ledger) AS ledger_amount,
       (SELECT coalesce(sum(settled_amount), 0) FROM orphans) AS orphan_amount,
       (SELECT coalesce(sum(expected_net * (settlement_count - 1)::INTEGER), 0)
        FROM order_payments WHERE settlement_count > 1) AS repeated_expected,
       (SELECT coalesce(sum(extra), 0) FROM (
            SELECT sum(settled_amount) - max(settled_amount) AS extra
            FROM classified GROUP BY settlement_row)) AS repeated_settled,
       (SELECT coalesce(sum(difference), 0) FROM classified) AS difference_sum
