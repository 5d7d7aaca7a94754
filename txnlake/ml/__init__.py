"""The fraud model: features, time-based splits, MLlib classifiers and evaluation."""
