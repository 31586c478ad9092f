"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file under ``sql/`` is named for what it computes. Placeholders expand
to shared queries, in this order: ``__HORIZON_TRUTH__`` (true values over
horizons), ``__SEASONAL_SCALES__`` (in-context seasonal errors), ``__FREQUENCY_LABELS__`` (series frequency
labels), ``__VISIBLE_INPUTS__`` (window rows as a
forecaster sees them), ``__WINDOW_ROWS__`` (context and horizon rows),
``__SERIES_WINDOWS__`` (rolling windows), ``__GRID_FILL__`` (filled grids),
``__SERIES_GRID__`` (grid instants), ``__MODAL_GAP__`` (modal gaps) and
``__CLEAN_PANEL__`` (the clean panel).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

SHARED = [("__HORIZON_TRUTH__", "horizon_truth"), ("__SEASONAL_SCALES__", "seasonal_scales"), ("__FREQUENCY_LABELS__", "frequency_labels"), ("__VISIBLE_INPUTS__", "visible_inputs"), ("__WINDOW_ROWS__", "window_rows"),
          ("__SERIES_WINDOWS__", "series_windows"), ("__GRID_FILL__", "grid_fill"), ("__SERIES_GRID__", "series_grid"),
          ("__MODAL_GAP__", "modal_gap"), ("__CLEAN_PANEL__", "clean_panel")]


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for marker, shared in SHARED:
        if marker in text:
            text = text.replace(marker, _strip(reference_sql(shared)))
    return text


def _strip(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
