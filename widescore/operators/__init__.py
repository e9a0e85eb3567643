"""DataFrame transformations for profiling, feature engineering, folds, augmentation, metrics and blending."""
