"""Structured Streaming jobs: churn scoring, anomaly scoring and the monthly revenue rollup."""
