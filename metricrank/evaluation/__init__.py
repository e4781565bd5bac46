"""Model evaluation: item ranks over the full catalog and the metrics derived from them."""
