"""Model fitting and validation plans: ridge from sufficient statistics, forward
selection, walk-forward backtests and the award forest."""
