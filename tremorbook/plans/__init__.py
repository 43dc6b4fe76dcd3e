"""Job entry points that run against a data directory.

Each takes a SparkSession and the directory of input tables (see ``sources.datasets``) and returns
its result as a DataFrame. Jobs that write also take an ``output_dir``, which defaults to a new
directory in the cluster's scratch space.
"""
