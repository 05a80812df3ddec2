"""wattline: fleet-wide electricity meter analytics on Spark.

Every operator is a function from DataFrames to DataFrames that works on all
meters at once.  ``wattline.plans`` holds ready-made jobs that read the
standard tables from a folder and apply the operators with their default
parameters.
"""

__version__ = "0.1.0"
