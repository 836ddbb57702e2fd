-- uses: orphans
SELECT settlement_row, transaction_id, order_id, settled_amount, channel_fee, settlement_currency,
       '待查明：该订单号在三个平台均无记录，建议联系支付渠道（PingPong）获取该笔流水的原始交易凭证，核实是否为其他店铺误入账。'
           AS suggestion
FROM orphans
