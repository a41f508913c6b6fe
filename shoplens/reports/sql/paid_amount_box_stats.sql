-- uses: box_plots
SELECT * EXCLUDE (subject) RENAME (n AS n_orders) FROM box_plots WHERE subject = 'paid'
