"""rowsmith: record-data jobs on Spark.

The library loads user records that land as JSON Lines, distributes plain lists,
projects and maps rows through the DataFrame API or SQL views, binds rows to
declared record types, runs user-defined scalar functions and mergeable
aggregates, and delivers results as previews, per-row callbacks, text folders
or tables. Every operator is a plain function over DataFrames and Columns built
from Spark's own expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
