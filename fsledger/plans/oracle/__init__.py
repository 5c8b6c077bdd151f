"""DuckDB SQL stating what each report returns, one ``NAME.sql`` file per report.

The statements read views named like the tables of a tables folder
(``fs_entries``, ``crawl_files``, ``raw_lines``, ``dup_reports``,
``folder_history``, ``posix_users``, ``posix_groups``).  They are an
independent statement of each report's result, used to test the Spark jobs.
Approximate reports (quantiles, distinct estimates) and the tree walks have
no statement here; their tests compare against exact or brute-force results.
What several statements need is in a file of its own, ``_PART.sql``, and stands
for ``{PART}`` in them.
"""

from __future__ import annotations

from importlib import resources


def load_oracle_sql() -> dict[str, str]:
    """Map each report name to its SQL text."""
    texts = {e.name.removesuffix(".sql"): e.read_text(encoding="utf-8") for e in resources.files(__name__).iterdir() if e.name.endswith(".sql")}
    parts = {name: text for name, text in texts.items() if name.startswith("_")}
    out = {}
    for name in sorted(texts.keys() - parts.keys()):
        out[name] = texts[name]
        for part, text in parts.items():
            out[name] = out[name].replace("{" + part[1:] + "}", text)
    return out
