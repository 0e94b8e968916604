"""Warehouse models: staging views, intermediate models and the eight marts.

A model is a function from DataFrames to a lazy DataFrame. `tillhouse.plans` materializes them.
"""
