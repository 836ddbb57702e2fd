-- uses: first_lines, ledger
SELECT o.* FROM first_lines o ANTI JOIN ledger l ON o.order_id IS NOT DISTINCT FROM l.order_id
