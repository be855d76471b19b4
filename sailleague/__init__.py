"""Sailing-league analytics on Spark.

Turns raw regatta result sheets, rosters, survey answers and entry forms into
typed league tables, resolves club and sailor identities, audits the tables,
and answers the league's questions (standings, winners, averages) as
DataFrame jobs built from Spark's own functions.
"""

__version__ = "0.1.0"
