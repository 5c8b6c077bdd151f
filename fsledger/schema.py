"""Typed layout of a file-system inventory and of the tables derived from it.

An inventory has one row per file or directory seen by a crawl.  Files carry
``pw_fcount = -1`` and ``pw_dirsum = 0``; directories carry the number of their
direct entries and the byte sum of their direct files (not recursive).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 inventory columns in the crawler's header order, with their types.
INVENTORY_FIELDS: list[tuple[str, T.DataType]] = [
    ("inode", T.LongType()),
    ("parent_inode", T.LongType()),
    ("depth", T.IntegerType()),
    ("path", T.StringType()),
    ("extension", T.StringType()),
    ("uid", T.LongType()),
    ("gid", T.LongType()),
    ("st_size", T.LongType()),
    ("st_dev", T.LongType()),
    ("st_blocks", T.LongType()),
    ("st_nlink", T.LongType()),
    ("st_mode", T.StringType()),
    ("st_atime", T.LongType()),
    ("st_mtime", T.LongType()),
    ("st_ctime", T.LongType()),
    ("pw_fcount", T.LongType()),
    ("pw_dirsum", T.LongType()),
]

INVENTORY_COLUMNS: list[str] = [name for name, _ in INVENTORY_FIELDS]

INVENTORY = T.StructType([T.StructField(n, t, True) for n, t in INVENTORY_FIELDS])

# Inventory plus the name of the crawl file each row came from.
SOURCED_INVENTORY = T.StructType(
    INVENTORY.fields + [T.StructField("source_file", T.StringType(), True)]
)
SOURCED_COLUMNS: list[str] = INVENTORY_COLUMNS + ["source_file"]

# Columns that must parse as base-10 64-bit integers in a crawl record
# (every column except path, extension and st_mode).
INTEGER_COLUMNS: list[str] = [
    n for n, t in INVENTORY_FIELDS if isinstance(t, (T.LongType, T.IntegerType))
]

# The header line the crawler writes at the top of every inventory CSV.
CRAWLER_HEADER = (
    'inode,parent-inode,directory-depth,"filename","fileExtension",UID,GID,'
    'st_size,st_dev,st_blocks,st_nlink,"st_mode",st_atime,st_mtime,st_ctime,'
    "pw_fcount,pw_dirsum"
)

# Header spellings accepted for each inventory column, compared after
# lower-casing and trimming spaces and quotes.  Covers the crawler's hyphenated
# names, the importer's short names and our own names.
HEADER_ALIASES: dict[str, str] = {
    "inode": "inode",
    "parent-inode": "parent_inode",
    "p_inode": "parent_inode",
    "parent_inode": "parent_inode",
    "directory-depth": "depth",
    "d_depth": "depth",
    "depth": "depth",
    "filename": "path",
    "path": "path",
    "fileextension": "extension",
    "extension": "extension",
    "uid": "uid",
    "gid": "gid",
    "st_size": "st_size",
    "st_dev": "st_dev",
    "st_blocks": "st_blocks",
    "st_nlink": "st_nlink",
    "st_mode": "st_mode",
    "st_atime": "st_atime",
    "st_mtime": "st_mtime",
    "st_ctime": "st_ctime",
    "pw_fcount": "pw_fcount",
    "pw_dirsum": "pw_dirsum",
}

# Columns of the persisted folder table.
FOLDER_COLUMNS: list[str] = [
    "path", "uid", "gid", "st_atime", "st_mtime", "pw_fcount", "pw_dirsum",
    "TiB", "GiB", "MiBAvg",
]

# Columns of a duplicates report.
DUPLICATE_COLUMNS: list[str] = ["filename", "modified", "bytesize", "no", "duplicates"]

DUPLICATES_REPORT = T.StructType([
    T.StructField("filename", T.StringType(), True),
    T.StructField("modified", T.LongType(), True),
    T.StructField("bytesize", T.LongType(), True),
    T.StructField("no", T.LongType(), True),
    T.StructField("duplicates", T.StringType(), True),
])

FOLDER_TABLE = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("uid", T.LongType(), True),
    T.StructField("gid", T.LongType(), True),
    T.StructField("st_atime", T.LongType(), True),
    T.StructField("st_mtime", T.LongType(), True),
    T.StructField("pw_fcount", T.LongType(), True),
    T.StructField("pw_dirsum", T.LongType(), True),
    T.StructField("TiB", T.LongType(), True),
    T.StructField("GiB", T.LongType(), True),
    T.StructField("MiBAvg", T.LongType(), True),
])

# Units used in reports.
MIB = 1 << 20
GIB = 1 << 30
TIB = 1 << 40
SECONDS_PER_DAY = 86400
