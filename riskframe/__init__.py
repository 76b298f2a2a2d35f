"""Spark-native profiling, cleaning and modelling of labelled tables with a rare positive class.

The building blocks are plain functions from DataFrame to DataFrame:

* ``riskframe.sources``    reading, typing and writing tables, and the intake feed
* ``riskframe.functions``  column expressions shared by the operators
* ``riskframe.operators``  profiling, missing values, outliers, correlation, roll-ups,
  sampling, modelling and evaluation
* ``riskframe.plans``      ready-made jobs over the loan tables, each taking a data folder
* ``riskframe.streaming``  Structured Streaming jobs over the repayment and intake feeds
"""

__version__ = "0.1.0"
