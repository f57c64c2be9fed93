"""carelake: a Spark-native analytics pipeline for health-insurance claims.

Raw extracts (patients, subscribers, claims, hospitals, diseases, insurance
groups, plans and the plan-to-group mapping) are cleaned into a silver
layer, modelled as a star schema of seven dimensions and a claims fact in a
gold layer, loaded into typed catalog tables, and used to answer business
questions and reports. Every step is a DataFrame transformation that runs on
Spark alone.
"""

__version__ = "0.1.0"
