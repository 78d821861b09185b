-- Earlier orders and deliveries of each order's buyer and sellers, by comparing orders in pairs (DuckDB).
WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS bought,
        CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date END AS arrived,
        coalesce(date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) > 0, false)::INT AS late
    FROM shop_orders
),
b AS (SELECT o.*, c.customer_unique_id AS buyer FROM o LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) c USING (customer_id)),
s AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL),
of_buyer AS (
    SELECT x.order_id, count(*) FILTER (y.bought < x.bought) AS orders, count(*) FILTER (y.arrived < x.bought) AS deliveries,
        coalesce(sum(y.late) FILTER (y.arrived < x.bought), 0) AS late
    FROM b x JOIN b y ON x.buyer = y.buyer AND x.order_id <> y.order_id GROUP BY x.order_id
),
of_sellers AS (
    SELECT x.order_id, count(*) AS deliveries, sum(y.late) AS late
    FROM o x JOIN s sx USING (order_id) JOIN s sy ON sx.seller_id = sy.seller_id AND sx.order_id <> sy.order_id
    JOIN o y ON y.order_id = sy.order_id WHERE y.arrived < x.bought GROUP BY x.order_id
)
SELECT b.order_id, CASE WHEN buyer IS NOT NULL THEN coalesce(p.orders, 0) END AS buyer_orders,
    CASE WHEN buyer IS NOT NULL THEN coalesce(p.deliveries, 0) END AS buyer_deliveries,
    CASE WHEN buyer IS NOT NULL THEN coalesce(p.late, 0) END AS buyer_late,
    CASE WHEN b.order_id IN (SELECT order_id FROM s) THEN coalesce(q.deliveries, 0) END AS seller_deliveries,
    CASE WHEN b.order_id IN (SELECT order_id FROM s) THEN coalesce(q.late, 0) END AS seller_late
FROM b LEFT JOIN of_buyer p USING (order_id) LEFT JOIN of_sellers q USING (order_id) WHERE bought IS NOT NULL
