-- uses: daily_sales_ledger, order_amounts, stream_daily_orders, inventory_snapshots
SELECT sales_date, revenue, cogs, gross_profit,
       year(sales_date)::INT AS year, month(sales_date)::INT AS month,
       quarter(sales_date)::INT AS quarter, (isodow(sales_date) % 7)::INT AS day_of_week,
       dayofyear(sales_date)::INT AS day_of_year, week(sales_date)::INT AS week_of_year,
       (isodow(sales_date) > 5)::INT AS is_weekend,
       ordered.* EXCLUDE (order_date, late_orders), sold.*, visited.*, returned.*,
       shipped.*, paid.*,
       stock.* EXCLUDE (snapshot_date, inv_total_sold)
FROM daily_sales_ledger
JOIN stream_daily_orders ordered ON order_date = sales_date
LEFT JOIN inventory_snapshots stock ON snapshot_date = month_start - 1,
LATERAL (SELECT sum(quantity)::BIGINT AS total_items_sold,
                sum(l.revenue)::DOUBLE AS total_item_revenue,
                sum(discount_amount)::DOUBLE AS total_discount,
                avg(discount_amount) AS avg_discount_per_line,
                count(DISTINCT product_id) AS unique_products_sold, count(promo_id) AS promo_lines,
                count(*) AS total_lines, 100 * count(promo_id) / count(*) AS promo_pct
         FROM costed_lines l
         WHERE l.order_date = sales_date) sold,
LATERAL (SELECT sum(sessions)::BIGINT AS total_sessions,
                sum(unique_visitors)::BIGINT AS total_visitors,
                sum(page_views)::BIGINT AS total_page_views, avg(bounce_rate) AS avg_bounce_rate,
                avg(avg_session_duration_sec) AS avg_session_duration
         FROM web_traffic
         WHERE traffic_date = sales_date) visited,
LATERAL (SELECT count(*) AS daily_returns,
                coalesce(sum(return_quantity), 0)::BIGINT AS daily_return_qty,
                coalesce(sum(refund_amount), 0)::DOUBLE AS daily_refund_amount
         FROM order_returns
         WHERE return_date = sales_date) returned,
LATERAL (SELECT count(*) AS daily_shipments, avg(shipping_fee) AS avg_shipping_fee,
                coalesce(sum(shipping_fee), 0)::DOUBLE AS total_shipping_fee
         FROM shipments
         WHERE ship_date = sales_date) shipped,
LATERAL (SELECT avg(payment_value) AS avg_payment_value, avg(installments) AS avg_installments
         FROM payments JOIN shop_orders o USING (order_id)
         WHERE o.order_date = sales_date) paid
