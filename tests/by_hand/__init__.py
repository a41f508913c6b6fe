"""Report tests on small synthetic datasets with hand-computed expected values."""
