"""Tree walks and approximate reports, checked against brute force in pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from fsledger.plans import reports


def _entries(tables_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/fs_entries.parquet")


def _brute_subtree(e: pd.DataFrame) -> dict:
    dirs = e[e.pw_fcount >= 0].sort_values("pw_dirsum", ascending=False)
    dirs = dirs.drop_duplicates(["source_file", "st_dev", "inode", "path"])
    out = {}
    for (src, dev), g in dirs.groupby(["source_file", "st_dev"]):
        by_inode = {}
        for r in g.sort_values("path").itertuples():
            by_inode.setdefault(r.inode, r)
        parent = {}
        for r in g.itertuples():
            p = by_inode.get(r.parent_inode)
            parent[(r.inode, r.path)] = (p.inode, p.path) if p is not None else None
        own = {(r.inode, r.path): int(r.pw_dirsum) for r in g.itertuples()}
        total = {k: 0 for k in own}
        count = {k: 0 for k in own}
        for k in own:
            seen, cur = set(), k
            while cur is not None and cur not in seen:
                seen.add(cur)
                total[cur] += own[k]
                count[cur] += 1
                cur = parent[cur]
        for k in own:
            out[(src, int(dev), int(k[0]), k[1])] = (own[k], total[k], count[k])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_subtree_usage_matches_brute_force(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    got = reports.subtree_usage(spark, tables_dir).toPandas()
    expected = _brute_subtree(_entries(tables_dir))
    assert len(got) == len(expected)
    for r in got.itertuples():
        key = (r.source_file, int(r.st_dev), int(r.inode), r.path)
        assert (int(r.own_bytes), int(r.subtree_bytes), int(r.subtree_dirs)) == expected[key]
        assert r.subtree_bytes >= r.own_bytes


def _brute_rebuild(e: pd.DataFrame) -> dict:
    out = {}
    entries = e.drop_duplicates(["source_file", "st_dev", "inode", "path"])
    for (src, dev), g in entries.groupby(["source_file", "st_dev"]):
        parent_of = {}
        for r in g[g.pw_fcount >= 0].sort_values("path").itertuples():
            parent_of.setdefault(r.inode, r)
        for r in g.itertuples():
            hops, names, cur, seen = 0, [], r, set()
            while True:
                key = (cur.inode, cur.path)
                if key in seen:
                    hops, names = None, None
                    break
                seen.add(key)
                p = parent_of.get(cur.parent_inode) if cur.parent_inode != 0 else None
                if p is None:
                    names.append(cur.path)
                    break
                names.append(cur.path.rsplit("/", 1)[-1])
                hops += 1
                cur = p
            rebuilt = None if names is None else "/".join(reversed(names))
            out[(src, int(dev), int(r.inode), r.path)] = (hops, rebuilt, rebuilt == r.path)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebuild_paths_matches_brute_force(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    got = reports.rebuild_paths(spark, tables_dir).toPandas()
    expected = _brute_rebuild(_entries(tables_dir))
    assert len(got) == len(expected)
    for r in got.itertuples():
        hops = None if pd.isna(r.hops) else int(r.hops)
        rebuilt = None if pd.isna(r.rebuilt) else r.rebuilt
        assert (hops, rebuilt, bool(r.consistent)) == expected[(r.source_file, int(r.st_dev), int(r.inode), r.path)]


def test_file_size_quantiles_rank_error(spark, tables):
    got = reports.file_size_quantiles(spark, tables).toPandas().set_index("extension")
    e = _entries(tables)
    files = e[e.pw_fcount == -1].assign(extension=lambda d: d.extension.fillna(""))
    for ext, g in files.groupby("extension"):
        sizes = np.sort(g.st_size.to_numpy())
        n = len(sizes)
        row = got.loc[ext]
        assert int(row.n_files) == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = np.searchsorted(sizes, row[col], "left") + 1
            hi = np.searchsorted(sizes, row[col], "right")
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (ext, col)
    assert set(got.index) == set(files.extension.unique())


def test_approx_distinct_names_close(spark, tables):
    got = reports.approx_distinct_names(spark, tables).toPandas()
    e = _entries(tables)
    files = e[e.pw_fcount == -1]
    names = files.assign(name=files.path.str.rsplit("/", n=1).str[-1])
    exact = names.groupby("st_dev").name.nunique()
    assert set(got.st_dev) == set(exact.index)
    for r in got.itertuples():
        assert abs(r.distinct_names_est - exact[r.st_dev]) <= max(2, 0.05 * exact[r.st_dev])


def test_access_age_quantiles_rank_error(spark, tables):
    as_of = 1782864000
    got = reports.access_age_quantiles(spark, tables).toPandas().set_index("uid")
    e = _entries(tables)
    files = e[(e.pw_fcount == -1) & e.st_atime.notna()]
    assert set(got.index) == set(files.uid)
    for uid, g in files.groupby("uid"):
        days = np.sort((as_of - g.st_atime.to_numpy()) // 86400)
        n = len(days)
        assert int(got.loc[uid].n_files) == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo, hi = (np.searchsorted(days, got.loc[uid][col], side) for side in ("left", "right"))
            assert lo + 1 - 0.01 * n <= math.ceil(q * n) <= hi + 0.01 * n, (uid, col)
