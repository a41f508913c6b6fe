-- uses: daily_sales_ledger
SELECT sales_date, revenue,
       CASE WHEN count(*) OVER last_30 = 30 THEN avg(revenue) OVER last_30 END AS ma_30,
       revenue >= quantile_cont(revenue, 0.99) OVER () AS is_spike,
       CASE WHEN strftime(sales_date, '%m-%d') NOT IN ('11-11', '12-12') THEN NULL
            WHEN avg(revenue) OVER nearby > 0 THEN revenue / avg(revenue) OVER nearby
            ELSE 0 END AS event_lift,
       coalesce(event_lift > 1.5, false) AS is_notable_event
FROM daily_sales_ledger
WINDOW last_30 AS (ORDER BY sales_date ROWS 29 PRECEDING),
       nearby AS (ORDER BY sales_date
                  RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING)
