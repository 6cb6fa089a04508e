"""Web-session lakehouse jobs on Apache Spark.

Raw session exports land as a bronze table, every session is parsed and graded
CLEAN / WARN / FAIL in silver, and gold publishes daily KPIs, visitor
summaries, device performance and a flat session fact table. Every step is a
DataFrame function built from Spark's own expressions.
"""

__version__ = "0.1.0"
