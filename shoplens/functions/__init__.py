"""Building blocks that know nothing about the shop: expressions, joins, windows and ranks."""
