"""Analytics on the typed history. Each analysis pre-aggregates readings into totals or histograms before shuffling."""
