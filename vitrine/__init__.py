"""vitrine: Spark jobs for an online shop's raw exports, warehouse and reports.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark's own
expressions; reading and writing happen at the edges (``vitrine.sources``) and
in the end-to-end jobs (``vitrine.plans``, ``vitrine.streaming``).
"""

__version__ = "0.1.0"
