-- uses: classified, orphans
SELECT platform, order_row, settlement_row, order_id, settled_amount, difference, class_code,
       date_trunc('month', make_timestamp(epoch_us(greatest(loaded_at, ledger_loaded_at))))::DATE
           AS changed_month
FROM classified
UNION ALL
SELECT NULL, NULL, settlement_row, order_id, settled_amount, NULL, 'orphan',
       date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE
FROM orphans
