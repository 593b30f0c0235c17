WITH po AS (SELECT order_id, CAST(date_trunc('month', min(order_purchase_timestamp)) AS DATE) AS m
            FROM market_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
mo AS (SELECT m, count(*) AS n FROM po GROUP BY 1),
med AS (SELECT median(n)::DOUBLE AS md FROM mo),
f AS (SELECT m, n, md, n >= 0.5 * md AS ok FROM mo, med)
SELECT m AS purchase_month, n::BIGINT AS orders, md AS median_orders, ok AS is_complete,
       (SELECT max(m) FROM f WHERE ok) AS last_complete_month FROM f
