"""Helpers to replay a stored table as a stream of files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_table(src: str, order: str, parts: int) -> list[str]:
    """Write the rows of ``src`` sorted by ``order`` as ``parts`` Parquet files
    in a new folder; return the file paths in arrival order (files are
    written later by :func:`land`)."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    size = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        piece = table.slice(i * size, size)
        path = os.path.join(folder, f".pending-{i:03d}.parquet")
        pq.write_table(piece, path)
        staged.append(path)
    return staged


def land(paths: list[str]) -> None:
    """Make pending files visible to the stream (an atomic rename in place)."""
    for p in paths:
        d, name = os.path.split(p)
        os.replace(p, os.path.join(d, name.replace(".pending-", "part-")))


def folder_of(paths: list[str]) -> str:
    return os.path.dirname(paths[0])
