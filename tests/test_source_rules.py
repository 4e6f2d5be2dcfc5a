"""Static guards on the library source: no overwriting of given paths, no local checkpoints or temp folders, no row UDFs."""

from __future__ import annotations

import pathlib

import storelens

SOURCE = pathlib.Path(storelens.__file__).parent
FORBIDDEN = {
    '"overwrite"': "writes must go to fresh versions, never replace a given path",
    "localCheckpoint": "lineage is cut with reliable checkpoints or written tables",
    "tempfile": "jobs write only under paths they are given or the shared checkpoint folder",
    "shutil": "the library removes no files",
    "@F.udf": "row-at-a-time Python UDFs are not used",
    "F.udf(": "row-at-a-time Python UDFs are not used",
    ".rdd": "the library works on DataFrames",
}


def test_library_source_avoids_forbidden_calls():
    found = [
        f"{path.relative_to(SOURCE)}: {needle} ({why})"
        for path in SOURCE.rglob("*.py")
        for needle, why in FORBIDDEN.items()
        if needle in path.read_text(encoding="utf-8")
    ]
    assert not found, found
