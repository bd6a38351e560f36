"""Predefined queries over a directory of input datasets.

Each query takes a SparkSession and that directory, and binds operators or a job to its inputs. Days
and periods are keyword arguments. A query that runs a job writes the job's tables to a new scratch
directory; call the job directly to retain them. Queries that can be expressed in SQL have an
independent reference implementation in an adjacent file of the same name; tests compare the two.
"""
