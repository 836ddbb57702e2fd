-- uses: lines, ledger
SELECT *
FROM (
    SELECT platform, order_id, min(loaded_at) AS first_loaded_at,
           min(loaded_at) + INTERVAL 336 HOUR AS deadline
    FROM lines
    WHERE order_id IS NOT NULL
    GROUP BY ALL
) o
WHERE deadline < (SELECT max(loaded_at) FROM ledger)
  AND NOT EXISTS (FROM ledger l WHERE l.order_id = o.order_id AND l.loaded_at <= deadline)
