"""Stage tables shared by the jobs: units, climate panel, clean detections, counts, panel.

Each builder writes its stage once per data folder, parameters and library version,
and later calls read it back. Lineage therefore stops at each stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberpanel.config import TRAIN_END
from emberpanel.operators.panel import add_features, joined_panel, month_spine, monthly_counts, panel_losses
from emberpanel.operators.spatial import DEFAULT_CELL, points_in_units, tile_index
from emberpanel.sources.boundaries import feature_errors, parse_features, unit_table
from emberpanel.sources.climate import climate_rows, latest_months
from emberpanel.sources.detections import clean_detections, confident, in_box
from emberpanel.sources.stages import require_rows, stage
from emberpanel.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Landed tables that the feature panel depends on.
PANEL_TABLES = ("climate_responses", "detections", "boundaries", "states")


def _inputs(data_dir: str, *tables: str) -> list[str]:
    return [table_path(data_dir, t) for t in tables]


def units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit table stage; fails when no feature was landed, reports features without a code."""
    def build() -> DataFrame:
        boundaries = require_rows(read_table(spark, data_dir, "boundaries"), "boundary features")
        bad = boundary_errors(spark, data_dir).count()
        if bad:
            log.warning("%d boundary features have no code property; boundary_errors lists them", bad)
        return unit_table(boundaries, read_table(spark, data_dir, "states"))
    return stage(spark, "units", build, _inputs(data_dir, "boundaries", "states"))


def boundary_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature that names no unit code: a stage beside the unit table, which leaves them out."""
    return stage(spark, "boundary_errors", lambda: feature_errors(parse_features(read_table(spark, data_dir, "boundaries"))),
                 _inputs(data_dir, "boundaries"))


def climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate panel stage: one row per unit and month, latest landing, names from units."""
    def build() -> DataFrame:
        responses = require_rows(read_table(spark, data_dir, "climate_responses"), "climate responses")
        rows = climate_rows(latest_months(responses))
        names = units(spark, data_dir).select("unit_id", "name")
        return rows.join(names, "unit_id", "left")
    staged = stage(spark, "climate_panel", build, _inputs(data_dir, "climate_responses", "boundaries", "states"))
    return staged


def raw_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw detection stage: the landed rows as they came."""
    return stage(spark, "raw_detections", lambda: read_table(spark, data_dir, "detections"),
                 _inputs(data_dir, "detections"))


def clean(spark: SparkSession, data_dir: str, report: bool = False) -> DataFrame:
    """Clean detection stage (distinct confident observations in the box, earliest landing)."""
    def build() -> DataFrame:
        # Read where they landed: only the cleaning report needs a copy of the rows as they came.
        return clean_detections(require_rows(read_table(spark, data_dir, "detections"), "detections"))
    staged = stage(spark, "clean_detections", build, _inputs(data_dir, "detections"))
    if report:
        row = cleaning_counts(spark, data_dir).first()
        log.warning("detections: %d landed, %d confident, %d of them in the box, %d distinct", row.landed, row.confident, row.in_box, row.distinct)
    return staged


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """landed, confident, in_box, distinct: detections left after each cleaning step (a stage of one row)."""
    def build() -> DataFrame:
        kept = raw_detections(spark, data_dir).agg(
            F.count(F.lit(1)).alias("landed"), F.count_if(confident()).alias("confident"), F.count_if(confident() & in_box()).alias("in_box"))
        return kept.withColumn("distinct", F.lit(clean(spark, data_dir).count()))
    return stage(spark, "cleaning_counts", build, _inputs(data_dir, "detections"))


def tiles(spark: SparkSession, data_dir: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """Tile index stage of the units for the point-in-polygon join."""
    return stage(spark, "unit_tiles", lambda: tile_index(units(spark, data_dir), cell),
                 _inputs(data_dir, "boundaries", "states"), {"cell": cell})


def located(spark: SparkSession, data_dir: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """Clean detections strictly inside a unit, with unit_id."""
    return points_in_units(clean(spark, data_dir), tiles(spark, data_dir, cell), cell)


def counts(spark: SparkSession, data_dir: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """Monthly count stage: unit_id, data, focos."""
    def build() -> DataFrame:
        require_rows(read_table(spark, data_dir, "detections"), "detections")
        return monthly_counts(located(spark, data_dir, cell).select("unit_id", "acq_date"))
    return stage(spark, "monthly_counts", build, _inputs(data_dir, "detections", "boundaries", "states"),
                 {"cell": cell})


def base_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate panel left-joined to monthly counts (missing counts 0), before any NULL drop."""
    return joined_panel(climate(spark, data_dir), counts(spark, data_dir))


def panel_rows(spark: SparkSession, data_dir: str, q: float = 0.75, cutoff: str = TRAIN_END, spine: bool = False) -> DataFrame:
    """All panel rows with their features, incomplete ones included (a stage); ``spine`` fills missing months first."""
    def build() -> DataFrame:
        climate_df = climate(spark, data_dir)
        if spine:
            climate_df = month_spine(climate_df)
        return add_features(joined_panel(climate_df, counts(spark, data_dir)), q=q, cutoff=cutoff)
    return stage(spark, "month_spine_rows" if spine else "panel_rows", build, _inputs(data_dir, *PANEL_TABLES), {"q": q, "cutoff": cutoff})


def losses(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rows that the panel loses to missing values, by column: a stage beside the panel, whichever job built that."""
    name = "month_spine_losses" if options.get("spine") else "panel_losses"
    return stage(spark, name, lambda: panel_losses(panel_rows(spark, data_dir, **options)), _inputs(data_dir, *PANEL_TABLES),
                 {k: v for k, v in options.items() if k != "spine"})


def features(spark: SparkSession, data_dir: str, report: bool = False, **options) -> DataFrame:
    """Feature panel: the complete ones of :func:`panel_rows`, with the same ``options``. ``report`` tells how many are lost."""
    if report:
        row = losses(spark, data_dir, **options).first()
        log.warning("feature panel: %d of %d rows removed for missing values (%.1f %%)", row.removed, row.rows, row.pct_removed)
    name = "month_spine_panel" if options.get("spine") else "feature_panel"
    return stage(spark, name, lambda: panel_rows(spark, data_dir, **options).na.drop(), _inputs(data_dir, *PANEL_TABLES),
                 {k: v for k, v in options.items() if k != "spine"})
