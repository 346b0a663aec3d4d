"""Distributed click-through-rate data work on Spark.

Feature monitoring, model monitoring, feature ranking, vocabulary building and
encoding, factorization-machine scoring and training, and upkeep of the dated
tables these jobs write. Every job is a DataFrame plan: Catalyst prunes and
pushes filters into the Parquet scans, aggregations run partial + final, and
Python runs on executors only inside the model operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "models", "streaming"]
