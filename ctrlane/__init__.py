"""ctrlane: click-through-rate analytics on Spark DataFrames.

Operators to profile, clean and encode wide impression tables, turn browsing
histories into features, sample and split reproducibly, and train, evaluate,
calibrate and blend click models with Spark MLlib, in batch or on a stream.
"""

__version__ = "0.1.0"
