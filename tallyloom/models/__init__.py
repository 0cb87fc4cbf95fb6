"""Machine learning models for prediction, segmentation, recommendation and imputation."""
