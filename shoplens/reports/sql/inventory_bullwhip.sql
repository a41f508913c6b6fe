SELECT count(*) AS product_months, count(*) FILTER (short = 1 AND surplus = 1) AS bullwhip_months,
       100 * bullwhip_months / nullif(product_months, 0) AS bullwhip_pct,
       (SELECT coalesce(sum(reorder_flag), 0)::BIGINT FROM inventory) AS reorder_flags
FROM (SELECT max(stockout_flag) AS short, max(overstock_flag) AS surplus
      FROM inventory
      GROUP BY product_id, date_trunc('month', snapshot_date))
