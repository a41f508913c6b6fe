-- uses: box_plots
SELECT * EXCLUDE (subject) RENAME (n AS n_days) FROM box_plots WHERE subject = 'day'
