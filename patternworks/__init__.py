"""patternworks: warehouse-modelling and product-analytics jobs on Spark.

Subpackages: ``sources`` (declared schemas, readers, table writers), ``functions``
(column expressions), ``operators`` (DataFrame -> DataFrame building blocks), ``plans``
(one function per job over a folder of tables) and ``streaming`` (raw-hit stream jobs).
"""

__version__ = "0.1.0"
