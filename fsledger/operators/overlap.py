"""How much folders have in common: copies of single files by folder, and whole copied trees.

Files count as copies when name (or place beneath the tree), modification time
and size are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fsledger.functions.columns import base_name, directory_of
from fsledger.workspace import checkpoint_dir, scratch_path

FILE = ["name", "st_mtime", "st_size"]
#: Sets of files that so many folders share at most are compared folder by folder.
CROWD = 50


def _set_key(*members: str) -> list[Column]:
    """Aggregates that are equal for equal sets of distinct rows: their number and two independent 64-bit hashes."""
    return [F.count(F.lit(1)), F.bit_xor(F.xxhash64(*members)), F.bit_xor(F.xxhash64(F.lit("second"), *members))]


def _parts(path: str, n: Column) -> Column:
    """The first ``n`` parts of a path, or the last ``-n``."""
    return F.call_function("substring_index", F.col(path), F.lit("/"), n)


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def shared_sets(files: DataFrame) -> DataFrame:
    """``folder``, ``shared``, ``n``, ``bytes``: the sets of files that a folder shares with others.

    Files found in exactly the same folders form one set, so a copied folder of
    many files is one row for each of its copies.  ``shared`` is the set's key;
    its ``folders`` say how many have it.
    """
    folders, first, second = _set_key("folder")
    found_in = files.groupBy(*FILE).agg(F.struct(folders.alias("folders"), first.alias("a"), second.alias("b")).alias("shared"))
    copies = found_in.where("shared.folders > 1").withColumnsRenamed({c: f"of_{c}" for c in FILE})
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in FILE]
    return files.join(copies, same).groupBy("folder", "shared").agg(F.count(F.lit(1)).alias("n"), F.sum("st_size").alias("bytes"))


def best_matches(sets: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``folder``, ``best_match`` and ``n_with_best`` from ``shared_sets``.

    Sets in few folders are compared for every two folders.  Sets in more than
    ``crowd`` folders are not: folders with the same ones of these are taken
    together, so a file that lies in a million folders costs one comparison for
    each different combination of such files, not for every two folders.

    The best match shares either a set in few folders, and is then among the
    pairs with all that both have in common; or only sets in many, and is then
    the first folder of the best combination.
    """
    many = sets.where(F.col("shared.folders") > crowd)
    number, first, second = _set_key("shared")
    kinds = many.groupBy("folder").agg(F.struct(number.alias("sets"), first.alias("a"), second.alias("b")).alias("kind"))
    kinds = _stored(kinds, "kinds")
    # The two first folders of a combination: one may be the folder that looks for its match.
    order = Window.partitionBy("kind").orderBy("folder")
    members = kinds.withColumn("nth", F.row_number().over(order)).where("nth <= 2")
    one = members.where("nth = 1").select("folder", "kind")
    contents = many.join(one, "folder").select("kind", "shared", "n")
    common = _stored(
        contents.join(contents.select(F.col("kind").alias("other_kind"), "shared"), "shared")
        .groupBy("kind", "other_kind").agg(F.sum("n").alias("n_many")), "common-sets",
    )
    best_first = Window.partitionBy("kind").orderBy(F.desc("n_many"), "other")
    by_kind = (
        common.join(members.select(F.col("kind").alias("other_kind"), F.col("folder").alias("other")), "other_kind")
        .withColumn("place", F.row_number().over(best_first)).where("place <= 2").select("kind", "other", "n_many")
    )
    alike = kinds.join(by_kind, "kind").where("folder <> other").select("folder", "other", F.col("n_many").alias("n"))

    few = sets.where(F.col("shared.folders") <= crowd)
    pairs = (
        few.select("folder", "shared", "n").join(few.select(F.col("folder").alias("other"), "shared"), "shared")
        .where("folder <> other").groupBy("folder", "other").agg(F.sum("n").alias("n_few"))
    )
    whole = (
        pairs.join(kinds, "folder", "left")
        .join(kinds.select(F.col("folder").alias("other"), F.col("kind").alias("other_kind")), "other", "left")
        .join(common, ["kind", "other_kind"], "left")
        .select("folder", "other", (F.col("n_few") + F.coalesce("n_many", F.lit(0))).alias("n"))
    )
    best = whole.union(alike).groupBy("folder").agg(F.min(F.struct((-F.col("n")).alias("less"), "other")).alias("best"))
    return best.select("folder", F.col("best.other").alias("best_match"), (-F.col("best.less")).alias("n_with_best"))


def folder_overlap(inv: DataFrame, crowd: int = CROWD) -> DataFrame:
    """For each folder with files that other folders have too: how many, and the folder that has most of them.

    A folder's files are those of all crawls, each name, time and size once.
    ``best_match`` is the first by name of equally good ones.
    """
    files = (
        inv.where((F.col("pw_fcount") == -1) & F.col("path").isNotNull())
        .select(directory_of("path").alias("folder"), base_name("path").alias("name"), "st_mtime", "st_size").distinct()
    )
    files = _stored(files, "folder-files")
    sets = _stored(shared_sets(files), "shared-sets")
    shared = sets.groupBy("folder").agg(F.sum("n").alias("n_shared"), F.sum("bytes").cast("bigint").alias("shared_bytes"))
    sizes = files.groupBy("folder").agg(F.count(F.lit(1)).alias("n_files"))
    return shared.join(sizes, "folder").join(best_matches(sets, crowd), "folder").select(
        "folder", "n_files", "n_shared", "shared_bytes", "best_match", "n_with_best", (F.col("n_with_best") == F.col("n_files")).alias("fully_copied")
    )


def copied_trees(files: DataFrame, folders: DataFrame) -> DataFrame:
    """The topmost folders whose whole content also lies beneath another folder.

    ``files`` are the current files and ``folders`` the current folders.  Two
    folders are copies when the files beneath them, at any depth, are equal in
    place, time and size.  Each file is added to a hash of every folder above
    it, so no folder's list of files is ever gathered.  ``copy_of`` is the first
    of all copies by name: what lies in the others can go.
    """
    distinct = files.select("path", "st_mtime", "st_size").distinct()
    # A row for each folder above a file.  A path without a slash gives none here; as a filter, that condition would
    # move into the search for the current files, and keep folders from sharing it.
    levels = distinct.withColumn("slashes", F.size(F.split("path", "/", -1)) - 1).withColumn(
        "n", F.explode(F.when(F.col("slashes") > 0, F.sequence(F.lit(1), F.col("slashes")))),
    )
    beneath = levels.select(
        _parts("path", F.col("n")).alias("folder"), _parts("path", F.col("n") - F.col("slashes") - 1).alias("rest"), "st_mtime", "st_size",
    )
    number, first, second = _set_key("rest", "st_mtime", "st_size")
    contents = beneath.groupBy("folder").agg(
        number.alias("n_files"), F.sum("st_size").cast("bigint").alias("bytes"), F.struct(number, first, second).alias("content"),
    )
    checkpoint_dir(files.sparkSession)
    trees = contents.join(folders.select(F.col("path").alias("folder")), "folder").checkpoint()
    groups = trees.groupBy("content").agg(F.min("folder").alias("copy_of"), F.count(F.lit(1)).alias("n_copies")).where("n_copies > 1")
    copied = trees.join(groups, "content").select(F.col("folder").alias("path"), "copy_of", "n_copies", "n_files", "bytes").checkpoint()
    higher = F.transform(F.sequence(F.lit(1), F.size(F.split("path", "/", -1)) - 1), lambda n: _parts("path", n))
    inner = copied.where(F.contains("path", F.lit("/"))).select("path", F.explode(higher).alias("above")).join(copied.select(F.col("path").alias("above")), "above", "left_semi")
    return copied.join(inner.select("path").distinct(), "path", "left_anti")
