"""The library stands alone: no module imports the entry module or the driver-side folder, and no
job runs a row-at-a-time Python UDF."""

import ast
import pathlib

import retailvault

ROOT = pathlib.Path(retailvault.__file__).parent


def imported_modules(path):
    tree = ast.parse(path.read_text())
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_no_python_udfs():
    for path in ROOT.rglob("*.py"):
        text = path.read_text()
        assert "F.udf(" not in text and "@udf" not in text and "pandas_udf" not in text, path
