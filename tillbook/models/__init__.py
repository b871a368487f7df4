"""Estimation, prediction and sampling. Results are deterministic and independent of input row order."""
