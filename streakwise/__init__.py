"""streakwise: habit-log analytics on Spark.

People answer a daily form with five yes/no habits.  This library turns the
raw form export, uploaded CSV files, daily check-ins and per-user text
journals into scores, streaks, league tables and clean journals, using
Spark DataFrame expressions throughout so the same code runs on a laptop
or a large cluster.
"""

__version__ = "0.1.0"
