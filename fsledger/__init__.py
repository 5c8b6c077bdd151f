"""fsledger: file-system inventory analytics on Spark.

Reads crawler inventories (one row of POSIX metadata per file or directory)
and reports space usage, file types, likely duplicates, large folders and
their owners, and how long those folders have gone unused.
"""

__version__ = "0.1.0"
