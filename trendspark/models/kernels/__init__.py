"""Numerical kernels that each task runs on its own partition."""
