"""Price regressors and price-tier classifiers, with their tuning and evaluation."""
