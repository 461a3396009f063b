"""Brute-force Python models of JSON-walking queries, used only as test expectations."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def as_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def key_paths(obj, prefix=None) -> set[str]:
    out = set()
    if isinstance(obj, dict):
        for key, value in obj.items():
            path = key if prefix is None else f"{prefix}.{key}"
            out.add(path)
            out |= key_paths(value, path)
    elif isinstance(obj, list):
        for value in obj:
            out |= key_paths(value, prefix)
    return out
