"""Roll-call alignment analytics on Spark.

The package turns nested roll-call documents and hand-compiled session files
into one vote table and measures how closely members, parties and the whole
chamber follow the government's voting guidance.  Every operator is a
DataFrame transformation built from Spark's own functions; terms, party
aliases, descriptions, overrides and featured parties are input tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
