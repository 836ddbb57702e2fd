-- uses: classified
SELECT platform, order_row, settlement_row, order_id, difference,
       CASE WHEN settled_amount = 0 OR total = 0 THEN 'zero_amount'
            WHEN settled_amount < 0 THEN 'refund'
            WHEN exchange_rate > 0 AND exchange_rate <> 1 THEN 'foreign_currency'
            WHEN count(*) OVER (PARTITION BY platform, order_row) > 1 THEN 'several_settlements'
            WHEN abs(settled_amount::DECIMAL(20, 4) - total) <= 0.02
              OR abs(settled_amount::DECIMAL(20, 4) + channel_fee - total) <= 0.02 THEN 'gross_paid'
            WHEN abs(difference - platform_fee) <= 0.02 THEN 'platform_fee_twice'
            WHEN abs(difference - platform_fee - channel_fee) <= 0.02 THEN 'both_fees'
            WHEN platform = 'amazon' AND abs(difference - fulfilment_fee) <= 0.02 THEN 'fulfilment_fee'
            ELSE 'unexplained' END AS cause
FROM classified
QUALIFY class_code = 'pending'
