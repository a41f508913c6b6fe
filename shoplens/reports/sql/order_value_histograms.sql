-- uses: equal_width_bins
SELECT measure, bin, bin_low, bin_high, n AS n_orders FROM equal_width_bins WHERE subject = 'order'
UNION ALL
SELECT 'units', (units - low)::BIGINT, units::DOUBLE, units::DOUBLE + 1, count(order_id)
FROM (SELECT min(units) AS low, unnest(generate_series(min(units), max(units))) AS units
      FROM order_economics)
LEFT JOIN order_economics USING (units)
GROUP BY units, low
