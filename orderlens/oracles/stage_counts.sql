SELECT count(*)::BIGINT AS placed, count(order_approved_at)::BIGINT AS approved,
       count(order_delivered_carrier_date)::BIGINT AS shipped, count(order_delivered_customer_date)::BIGINT AS delivered
FROM market_orders
