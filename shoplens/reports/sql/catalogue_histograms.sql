-- uses: equal_width_bins
SELECT measure, bin, bin_low, bin_high, n AS n_products
FROM equal_width_bins
WHERE subject = 'product'
