-- uses: abc_classes
SELECT abc_class, count(*) AS n_products, sum(revenue) AS revenue, class_product_pct,
       class_revenue_pct
FROM abc_classes
GROUP BY ALL
