"""Ready-made jobs: read the standard tables from a folder, run operators.

Each job is a function ``(spark, folder) -> DataFrame`` using the default
parameters of its operators.
"""
