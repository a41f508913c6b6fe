-- uses: discount_levels
SELECT category, d.discount_level, d.n_lines, 100 * (d.demand / base.demand - 1) AS order_lift_pct,
       order_lift_pct / d.discount_level AS elasticity, d.margin AS promo_margin_pct,
       d.margin - base.margin AS margin_erosion_pp,
       CASE WHEN base.line_profit > 0 THEN 100 * (d.line_profit / base.line_profit - 1) ELSE 0
       END AS profit_change_pct
FROM discount_levels d JOIN discount_levels base USING (category)
WHERE base.discount_level = 0 AND d.discount_level > 0 AND d.n_lines >= 30
