-- uses: stream_cart_merge
SELECT * EXCLUDE (source_rows) FROM stream_cart_merge
