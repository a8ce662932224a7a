"""Models fitted to transactions: customer clusters, price tiers, churn risk and forecasts."""
