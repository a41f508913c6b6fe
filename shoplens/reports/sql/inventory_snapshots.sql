SELECT snapshot_date, sum(stock_on_hand)::BIGINT AS inv_total_stock,
       sum(units_received)::BIGINT AS inv_total_received, sum(units_sold)::BIGINT AS inv_total_sold,
       avg(fill_rate) AS inv_avg_fill_rate, avg(stockout_days) AS inv_avg_stockout_days,
       sum(stockout_flag)::BIGINT AS inv_products_stockout,
       sum(overstock_flag)::BIGINT AS inv_products_overstock,
       avg(sell_through_rate) AS inv_avg_sell_through
FROM inventory
GROUP BY snapshot_date
