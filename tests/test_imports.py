"""Every module imports in a fresh interpreter with no Spark session running."""

from __future__ import annotations

import os
import subprocess
import sys

MODULES = [
    "courtline.jobs",
    "courtline.session",
    "courtline.functions.literals",
    "courtline.operators.graph",
    "courtline.plans.pipelines",
    "courtline.sources.feed_scan",
    "courtline.sources.registry",
    "courtline.sources.snapshots_csv",
    "courtline.streaming.loads",
]


def test_modules_import_without_a_session():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = "; ".join(f"import {m}" for m in MODULES)
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
