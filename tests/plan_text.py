"""The formatted physical plan of a DataFrame, as text."""

import contextlib
import io


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def runs_python(text: str) -> bool:
    """True when the plan evaluates Python code row by row or batch by batch."""
    return any(node in text for node in PYTHON_NODES)
