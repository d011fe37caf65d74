"""Analyses: profiling, churn, forecasting, segmentation and anomaly screening."""
