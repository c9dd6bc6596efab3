"""Job-posting analytics on Apache Spark.

Dated JSON snapshots of job boards go through three layers: Bronze (every capture, as landed), Silver (the
latest capture of each relevant posting) and Gold (four marts). Reports and models are built on those layers.
"""

__version__ = "0.1.0"
