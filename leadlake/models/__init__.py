"""Prediction and segmentation models trained with Spark's distributed MLlib."""
