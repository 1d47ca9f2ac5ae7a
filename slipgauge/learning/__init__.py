"""Models fitted to the portfolio: predictors, explanatory regressions and clustering."""
