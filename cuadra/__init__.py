"""cuadra: reconciliation of assigned staff against planned head-count on Spark.

Packages: ``functions`` (column expressions), ``sources`` (readers and sheet
ingestion), ``operators`` (DataFrame operators), ``plans`` (runnable queries
over a folder of tables) and ``streaming`` (continuous jobs).
"""

__version__ = "0.1.0"
