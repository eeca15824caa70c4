"""DataFrame -> DataFrame steps for statements, metrics, valuation and news."""
