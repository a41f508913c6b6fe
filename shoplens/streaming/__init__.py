"""Tables that are updated incrementally as new rows arrive, without a full rebuild."""
