"""sifter: Spark jobs for customer retention, media monitoring and a supplement catalog.

Every job is a plain ``DataFrame -> DataFrame`` function (see ``sifter.plans``) built
from Spark SQL expressions, so Catalyst can push filters into the scans, prune
columns and plan joins and aggregations for any data size.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
