"""Model data sets, exact stratified splits and folds, MLlib models, tuning and metrics."""
