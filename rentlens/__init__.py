"""rentlens: housing and film-rental analytics as Spark DataFrame jobs.

Every report, view, business function, validation and maintenance job is a
function from DataFrames to a DataFrame, so Catalyst plans the whole job and
the same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
