"""kinship: friendship-graph and user-profile analytics on Spark DataFrames.

Subpackages:

* ``kinship.sources`` - parsing raw landing lines (friend lists, profiles,
  saved results of earlier runs) and text input/output.
* ``kinship.functions`` - column expressions shared by the parsers.
* ``kinship.operators`` - DataFrame-to-DataFrame graph, profile, ranking,
  audit and estimation operators.
* ``kinship.plans`` - end-to-end reports and the query catalogue.
* ``kinship.streaming`` - incremental loads and reports on landing streams.
"""
