"""Predefined reports. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory is read as the raw layer unless ``layer="cleaned"`` is passed. Reports on the training
period take its inclusive end date as ``train_end``. Reports only select the inputs and cast
monetary columns to double; the business logic lives in the operators.
"""
