"""Prediction, recommendation and segmentation models trained on the logs."""
