"""Panel jobs: packing, validation, layouts, frequencies and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.operators import frequency as Q
from backcast.operators import reshape as R
from backcast.operators.grid import dense_grid, positioned, series_grid
from backcast.operators.panel import clean_panel, latest_attributes
from backcast.session import materialize
from backcast.outputs import JobOutputs
from backcast.sources.tables import read_table


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_panel(read_table(spark, root, "observations"))


def build_packed_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per series with time-ordered value lists and current static attributes."""
    attrs = latest_attributes(read_table(spark, root, "series_attrs"))
    return JobOutputs(spark, "build_packed_panel").write("panel", R.build_packed_panel(_clean(spark, root), attrs))


def validate_packed_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of every delivered packed series, which go to ``quarantine``; the others go to ``valid``."""
    packed, outputs = read_table(spark, root, "packed_series"), JobOutputs(spark, "validate_packed_panel")
    violations = outputs.write("violations", R.packed_violations(packed))
    for name, how in (("quarantine", "left_semi"), ("valid", "left_anti")):
        outputs.write(name, packed.join(violations, "series_id", how))
    return violations


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    """Valid packed series in the canonical long layout."""
    return R.read_panel(read_table(spark, root, "packed_series"))


def unpack_series(spark: SparkSession, root: str) -> DataFrame:
    """All packed rows as long rows by list index, unvalidated."""
    return R.unpack_series(read_table(spark, root, "packed_series"))


def explode_targets(spark: SparkSession, root: str) -> DataFrame:
    """One univariate series per clean-panel series and target."""
    return R.explode_targets(_clean(spark, root))


def combine_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per-target forecasts rejoined per series and step."""
    return R.combine_predictions(read_table(spark, root, "forecasts"))


def pack_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows packed into per-series step lists."""
    return R.pack_forecasts(read_table(spark, root, "forecasts"), read_table(spark, root, "tasks"))


def table_to_panel(spark: SparkSession, root: str) -> DataFrame:
    """The raw observation table packed per id with its detected roles."""
    obs = read_table(spark, root, "observations")
    return R.table_to_panel(obs, "series_key", "ts", ["dataset_id", "value", "volume", "price", "temperature"],
                            tie_breakers=["ingested_at"])


def limit_series(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the first 50 series of each dataset by id text."""
    return R.limit_series(_clean(spark, root), 50)


def profile_panel(spark: SparkSession, root: str) -> DataFrame:
    """Series and length statistics per dataset."""
    return R.profile_panel(_clean(spark, root))


def fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent content fingerprint per dataset."""
    return R.fingerprint(_clean(spark, root))


def modal_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Most-common-gap frequency label per series."""
    return Q.modal_frequency(_clean(spark, root))


def infer_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Exact regular frequency per series and per dataset."""
    return Q.infer_frequency(_clean(spark, root))


def regularize(spark: SparkSession, root: str) -> DataFrame:
    """Hourly averages of sub-hourly series on complete hourly grids."""
    return Q.regularize(_clean(spark, root))


def downsample(spark: SparkSession, root: str) -> DataFrame:
    """Daily series as weekly (Sunday) and month-end means."""
    return Q.downsample(_clean(spark, root))


def seasonal_period(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal period per task from its seasonality or its dataset's frequency."""
    panel = materialize(_clean(spark, root))
    labels = Q.modal_frequency(panel)
    series_ds = panel.groupBy("series_key").agg(F.min("dataset_id").alias("dataset_id"))
    return Q.seasonal_period(read_table(spark, root, "tasks"), labels, series_ds)


def fill_missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every grid instant of every series, absent ones inserted as missing."""
    panel = materialize(_clean(spark, root))
    spec = materialize(series_grid(panel))
    return fill_missing(panel, spec).select("series_key", "ts", "value", "volume", "filled")


def fill_missing(panel: DataFrame, spec: DataFrame) -> DataFrame:
    """Dense grid rows with panel values (``filled`` for inserted instants) plus off-grid rows."""
    pos = positioned(panel, spec)
    on = pos.where(F.col("on_grid")).select("series_key", "pos", "ts", "value", "volume")
    grid = dense_grid(spec).select("series_key", "pos", F.col("ts").alias("_gts"))
    filled = (grid.join(on, on=["series_key", "pos"], how="left")
              .select("series_key", "pos", F.col("_gts").alias("ts"), "value", "volume",
                      F.col("ts").isNull().alias("filled"), F.lit(True).alias("on_grid")))
    off = pos.where(~F.col("on_grid")).select("series_key", "pos", "ts", "value", "volume",
                                              F.lit(False).alias("filled"), F.lit(False).alias("on_grid"))
    return filled.unionByName(off)


def panel_to_wide(spark: SparkSession, root: str) -> DataFrame:
    """All series of each dataset aligned on their instants, one row per instant."""
    return R.panel_to_wide(clean_panel(read_table(spark, root, "observations")))
