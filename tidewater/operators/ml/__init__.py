"""Delay-risk model: features, splits, encoding, oversampling, training, thresholds and scoring."""
