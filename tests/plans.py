"""Reading a frame's physical plan as text through ``EXPLAIN``."""

from __future__ import annotations

import uuid


def plan_text(df) -> str:
    view = f"v_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    try:
        return df.sparkSession.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").first()[0]
    finally:
        df.sparkSession.catalog.dropTempView(view)
