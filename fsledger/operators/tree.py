"""Walks along the parent links of each crawl's tree.

Both operators use pointer jumping: every unresolved entry replaces its
current ancestor by that ancestor's own ancestor, so a chain of depth ``d`` is
resolved in about ``log2(d)`` rounds of one join each, rather than ``d``
rounds.  Each round's state is cut from its lineage with a reliable
``checkpoint()``.  A round that resolves nothing means the remaining entries
sit on a loop of parent links.

Joins are keyed by (crawl file, device, inode, path); a directory with very
many children is a skewed key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.functions.columns import base_name
from fsledger.workspace import checkpoint_dir

GROUP = ["source_file", "st_dev"]
KEY = ["source_file", "st_dev", "inode", "path"]


def _parents(inv: DataFrame) -> DataFrame:
    """Per (crawl file, device, inode) the directory that serves as parent: smallest path."""
    return (
        inv.where(F.col("pw_fcount") >= 0)
        .groupBy(*GROUP, "inode")
        .agg(F.min("path").alias("parent_path"))
        .withColumnRenamed("inode", "parent_inode")
    )


def _pointer_jump(state: DataFrame, step, growing: str | None = None, max_rounds: int = 64) -> tuple[DataFrame, DataFrame]:
    """Run pointer jumping until no entry resolves; return (resolved, looping).

    With ``growing``, an array column, it goes on until the arrays of looping
    entries have stopped growing.  Each round doubles the links followed, so
    ``max_rounds`` is out of reach; beyond it an error is raised.

    ``state`` rows carry ``KEY``, ``a_inode``/``a_path`` (current ancestor, null
    once resolved) and payload columns that ``step`` combines.  ``step(u, s)``
    gets unresolved rows ``u`` joined with their ancestor's state (columns
    prefixed ``s_``) and returns the new state rows.
    """
    checkpoint_dir(state.sparkSession)
    state = state.checkpoint()
    resolved_parts = [state.where(F.col("a_inode").isNull())]
    pending = state.where(F.col("a_inode").isNotNull())
    size = F.sum(F.size(growing)) if growing else F.lit(0)
    left = pending.agg(F.count("*"), size).first()
    for _ in range(max_rounds):
        if left[0] == 0:
            break
        everything = _union(resolved_parts + [pending])
        anc = everything.select(
            *GROUP,
            F.col("inode").alias("a_inode"),
            F.col("path").alias("a_path"),
            *[F.col(c).alias(f"s_{c}") for c in everything.columns if c not in KEY],
        )
        joined = pending.join(anc, GROUP + ["a_inode", "a_path"], "inner")
        nxt = step(joined).checkpoint()
        resolved_parts.append(nxt.where(F.col("a_inode").isNull()))
        pending = nxt.where(F.col("a_inode").isNotNull())
        before, left = left, pending.agg(F.count("*"), size).first()
        if left == before:
            break
    else:
        raise RuntimeError(f"parent chains are longer than {max_rounds} doublings")
    return _union(resolved_parts), pending


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_paths(inv: DataFrame) -> DataFrame:
    """Rebuild each entry's path from its chain of parents and compare it.

    Entries are distinct (crawl file, device, inode, path).  An entry's parent
    is the directory of the same crawl file and device whose inode is its
    ``parent_inode`` (smallest path among several); a top has
    ``parent_inode = 0`` or no parent.  ``rebuilt`` of a top is its path,
    otherwise its parent's ``rebuilt + "/" + name``.  ``hops`` counts the links
    followed.  Entries on a loop get null ``rebuilt`` and ``hops``.
    """
    entries = inv.groupBy(*KEY).agg(
        F.min("parent_inode").alias("parent_inode"), F.min("depth").alias("depth"),
        (F.max("pw_fcount") >= 0).alias("is_directory"),
    )
    linked = entries.join(_parents(inv), GROUP + ["parent_inode"], "left")
    is_top = (F.col("parent_inode") == 0) | F.col("parent_path").isNull()
    state = linked.select(
        *KEY,
        "depth",
        "is_directory",
        F.when(is_top, F.lit(None)).otherwise(F.col("parent_inode")).alias("a_inode"),
        F.when(is_top, F.lit(None)).otherwise(F.col("parent_path")).alias("a_path"),
        F.when(is_top, F.col("path")).otherwise(F.concat(F.lit("/"), base_name("path"))).alias("text"),
        F.when(is_top, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("hops"),
    )

    def step(j: DataFrame) -> DataFrame:
        return j.select(
            *KEY,
            "depth",
            F.col("s_a_inode").alias("a_inode"),
            F.col("s_a_path").alias("a_path"),
            F.concat(F.col("s_text"), F.col("text")).alias("text"),
            (F.col("hops") + F.col("s_hops")).alias("hops"),
        )

    # Only directories are walked; every file then takes the path of its directory.
    checkpoint_dir(inv.sparkSession)
    state = state.checkpoint()
    resolved, looping = _pointer_jump(state.where("is_directory").drop("is_directory"), step)
    loops = looping.select(
        *KEY, "depth", F.lit(None).cast("bigint").alias("hops"), F.lit(None).cast("string").alias("rebuilt")
    )
    directories = resolved.select(*KEY, "depth", "hops", F.col("text").alias("rebuilt")).unionByName(loops)
    above = resolved.select(
        *GROUP, F.col("inode").alias("a_inode"), F.col("path").alias("a_path"),
        F.col("hops").alias("_hops"), F.col("text").alias("_text"),
    )
    is_top = F.col("a_inode").isNull()
    files = state.where(~F.col("is_directory")).join(above, GROUP + ["a_inode", "a_path"], "left").select(
        *KEY, "depth",
        F.when(is_top, F.col("hops")).otherwise(F.col("hops") + F.col("_hops")).alias("hops"),
        F.when(is_top, F.col("text")).otherwise(F.concat("_text", "text")).alias("rebuilt"),
    )
    return directories.unionByName(files).select(
        *KEY, "depth", "hops", "rebuilt",
        F.coalesce(F.col("rebuilt") == F.col("path"), F.lit(False)).alias("consistent"),
    )


def subtree_usage(inv: DataFrame) -> DataFrame:
    """Bytes and directories beneath every directory of each crawl file's tree.

    Directories are distinct (device, inode, path) per crawl file among rows
    with ``pw_fcount >= 0`` (the largest ``pw_dirsum`` when rows differ).
    ``subtree_bytes`` sums ``pw_dirsum`` over the directory and every
    directory whose parent chain reaches it; files count only through
    ``pw_dirsum``.  Each directory's ancestor list, bounded by the tree depth,
    is built by pointer jumping and exploded once, so the final totals are a
    single grouped aggregation.
    """
    dirs = inv.where(F.col("pw_fcount") >= 0)
    nodes = dirs.groupBy(*KEY).agg(
        F.max(F.struct("pw_dirsum", "parent_inode")).alias("_d")
    ).select(*KEY, F.col("_d.pw_dirsum").alias("own_bytes"), F.col("_d.parent_inode").alias("parent_inode"))
    linked = nodes.join(_parents(inv), GROUP + ["parent_inode"], "left")
    is_top = F.col("parent_path").isNull()
    anc_struct = "struct<inode:bigint,path:string>"
    state = linked.select(
        *KEY,
        "own_bytes",
        F.when(is_top, F.lit(None)).otherwise(F.col("parent_inode")).alias("a_inode"),
        F.when(is_top, F.lit(None)).otherwise(F.col("parent_path")).alias("a_path"),
        F.array().cast(f"array<{anc_struct}>").alias("ancestors"),
    )

    def step(j: DataFrame) -> DataFrame:
        here = F.array(F.struct(F.col("a_inode").alias("inode"), F.col("a_path").alias("path")))
        return j.select(
            *KEY,
            "own_bytes",
            F.col("s_a_inode").alias("a_inode"),
            F.col("s_a_path").alias("a_path"),
            F.array_distinct(F.concat(F.col("ancestors"), here, F.col("s_ancestors"))).alias("ancestors"),
        )

    resolved, looping = _pointer_jump(state, step, growing="ancestors")
    # On a loop a directory is its own ancestor; it counts once.
    loop_rows = looping.withColumn("ancestors", F.array_except("ancestors", F.array(F.struct("inode", "path"))))
    everything = resolved.unionByName(loop_rows)
    contributions = everything.select(
        *GROUP, "own_bytes",
        F.explode(F.concat(
            F.array(F.struct(F.col("inode"), F.col("path"))), F.col("ancestors")
        )).alias("a"),
    )
    totals = contributions.groupBy(*GROUP, F.col("a.inode").alias("inode"), F.col("a.path").alias("path")).agg(
        F.sum("own_bytes").cast("bigint").alias("subtree_bytes"),
        F.count(F.lit(1)).alias("subtree_dirs"),
    )
    return nodes.join(totals, KEY, "left").select(
        *KEY, "own_bytes",
        F.coalesce(F.col("subtree_bytes"), F.col("own_bytes")).alias("subtree_bytes"),
        F.coalesce(F.col("subtree_dirs"), F.lit(1)).cast("bigint").alias("subtree_dirs"),
    )
