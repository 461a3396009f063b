"""Reference SQL statements shipped beside the plans.

Each ``.sql`` file in this folder states in plain SQL (DuckDB dialect, over tables
registered under their own names) what one plan computes. They serve as brute-force
checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def read_sql(name: str) -> str:
    return resources.files("ferrule.plans").joinpath(f"{name}.sql").read_text()


def compose(name: str) -> str:
    """The statement with every ``{other}`` placeholder replaced by that statement."""
    text = read_sql(name)
    for other in sorted(resources.files("ferrule.plans").iterdir(), key=lambda p: p.name):
        stem = other.name[:-4] if other.name.endswith(".sql") else None
        if stem and "{" + stem + "}" in text:
            inner = "\n".join(line for line in compose(stem).splitlines() if not line.startswith("--"))
            text = text.replace("{" + stem + "}", inner)
    return text
