"""End-to-end jobs.

Each job takes a ``SparkSession`` and the folder that holds the input tables,
writes the tables its purpose calls for under an output folder (by default a
fresh folder under the cluster's shared folder), and returns its result as a
``DataFrame``.
"""
