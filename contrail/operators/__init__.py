"""Reusable DataFrame operators: nearest-in-time and nearest-point matching, sequence lags, joins."""
