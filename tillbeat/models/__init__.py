"""Distributed model training and scoring with Spark ML or DataFrame aggregations."""
