"""Unit-level statistical models. Spark aggregates the data; only coefficients are collected."""
