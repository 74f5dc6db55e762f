"""Audience Engine: PySpark batch analytics on users, devices, documents and the links between them.

Subpackages:

* ``sources``   -- reading snapshot tables and edge lists; writing tables, day partitions, models and reports
* ``functions`` -- column expressions: dates, ratios, id checks, keyed random numbers, character mapping
* ``operators`` -- DataFrame operators: relational helpers, sampling, features, metrics, similarity,
                   embeddings, and the graph algorithms under ``operators.graph``
* ``plans``     -- end-to-end jobs composed from the operators, each with a ``run_*`` entry point that
                   takes a SparkSession and an input folder
* ``streaming`` -- tables kept up to date as new files arrive
"""

__version__ = "0.1.0"
