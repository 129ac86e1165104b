"""Numerical routines that tasks run on the time series or matrices of sums built by Spark."""
