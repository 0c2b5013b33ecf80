"""Reading a folder of delimited files, and stored files as typed tables."""

from __future__ import annotations

import os
import tempfile
from scrubframe.plans.apply import apply_plan
from scrubframe.plans.suggest import suggest_cleaning
from scrubframe.sources.delimited import column_names


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_column_names():
    assert column_names(["a", "", "a", "B", "b"]) == ["a", "_c1", "a_2", "B", "b_4"]
