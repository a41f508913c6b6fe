-- uses: equal_width_bins
SELECT bin, bin_low, bin_high, n AS n_days FROM equal_width_bins WHERE subject = 'day'
