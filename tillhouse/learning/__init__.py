"""Models trained on historical shop data using DataFrame aggregations and Spark MLlib.

Predictive models train on data before `Settings.training_cutoff` and return predictions and actual
outcomes for the remaining data, so every run is also a holdout evaluation.
"""
