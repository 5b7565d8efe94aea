"""Reading a DataFrame's physical plan as text, through ``DataFrame.explain``."""

import contextlib
import io


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
