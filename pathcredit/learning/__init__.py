"""ML models for attribution scoring, propensity, segmentation, cost imputation and spend."""
