"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries start from the raw tables. Those that select a best model evaluate all models unless given a list of candidates,
and `effort` controls the size of the hyperparameter search. A model that the application has just tuned on identical
rows is reused. Jobs run in a temporary workspace; for persistent outputs, use `lintel.plans`.
"""
