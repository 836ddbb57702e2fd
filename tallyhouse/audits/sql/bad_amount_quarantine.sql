-- uses: raw_lines, raw_ledger, null_tokens
SELECT source, row_no, standard_field, shop_id, raw_text,
       CASE WHEN raw_text IS NULL OR bare IN (FROM null_tokens) THEN 'blank'
            WHEN is_number THEN 'too_large'
            ELSE 'not_a_number' END AS reason
FROM (
    SELECT *, regexp_replace(raw_text, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare,
           regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number
    FROM (
        SELECT platform AS source, row_no, shop_id,
               unnest(['item_total', 'shipping', 'tax', 'total', 'platform_fee']) AS standard_field,
               unnest([item_total, shipping, tax, total, platform_fee]) AS raw_text
        FROM raw_lines
        UNION ALL
        SELECT 'ledger', settlement_row, shop_id,
               unnest(['income', 'outlay', 'channel_fee', 'exchange_rate', 'settled_amount']),
               unnest([income, outlay, channel_fee, exchange_rate, settled_amount])
        FROM raw_ledger
    )
)
WHERE is_number IS NOT TRUE
   OR if(standard_field = 'exchange_rate', try_cast(bare AS DECIMAL(18, 6)) IS NULL,
         try_cast(bare AS DECIMAL(18, 4)) IS NULL)
