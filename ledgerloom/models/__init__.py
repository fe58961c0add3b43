"""Predictive models. Each is trained on historical data, evaluated on a time-based holdout, and reports its metrics."""
