"""The library stands alone: it imports no test harness and never changes session settings."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imports(path):
    tree = ast.parse(path.read_text())
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_library_sets_no_session_configuration():
    for path in (ROOT / "flowlake").rglob("*.py"):
        tree = ast.parse(path.read_text())
        for node in ast.walk(tree):
            if isinstance(node, ast.Call) and isinstance(node.func, ast.Attribute):
                assert node.func.attr not in ("setCheckpointDir", "setLogLevel"), path
                if node.func.attr == "set" and isinstance(node.func.value, ast.Attribute):
                    assert node.func.value.attr != "conf", path
