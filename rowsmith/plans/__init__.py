"""Jobs: each is a function of (spark, base folder) that returns a DataFrame.

``base`` is the folder holding the input tables as ``<name>.parquet``. Jobs
that write folders put them under the session's shared folder (see
``rowsmith.session``) and return what they wrote, read back.
"""
