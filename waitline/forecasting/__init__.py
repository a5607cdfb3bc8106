"""Distributed forecasting of monthly time series.

Each series is modelled as ``trend * (1 + yearly + winter_pressure)`` plus Gaussian noise, following
Taylor and Letham, "Forecasting at Scale" (2018). The trend is piecewise linear with specified
changepoints. Both seasonal components are yearly Fourier series; the second is active only in winter.

Input rows have key columns, a month start date ``ds`` and a value ``y``. Spark builds the series,
distributes them across the cluster, computes predictions from the coefficients and evaluates them.
Only the linear algebra for model fitting runs in NumPy, on the executors.
"""
