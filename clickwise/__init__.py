"""clickwise: behavioural analytics on Spark.

A library of DataFrame functions for two kinds of raw data:

* the clickstream of a legal-advice website (cleaning, exploration,
  matrix-factorisation and association-rule recommendation, conversion
  models and navigation-path clustering), and
* the subscriber systems of a cable-TV and broadband operator (cleaning,
  rule-driven profile labels, a retention classifier and live order totals
  kept by Structured Streaming).

Every operator takes and returns DataFrames so that Catalyst plans whole
pipelines; the ``plans`` package wires them into the jobs a data team runs.
"""

__version__ = "0.1.0"
