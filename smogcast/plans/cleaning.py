"""Cleaning jobs over the observation panel.

The rules run in a fixed order - drop columns, null out-of-range values, fix PM order, clamp
negatives, winsorize, impute by nearest neighbours, remove duplicate rows - and each is also
exposed on its own so its effect can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.operators import cleaning as C
from smogcast.operators.impute import apply_cells, knn_cells, knn_cells_in_blocks
from smogcast.plans.panel import ingest_observations
from smogcast.session import cut_lineage, state_dir

KEY = ["station_id", "ts"]
RANGED = list(P.VALID_RANGES)


def ranged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel after the range rule (every column kept)."""
    return C.null_out_of_range(ingest_observations(spark, data_dir))


def ordered_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel after the range rule and the PM-order fix (every column kept)."""
    return C.fix_pm_order(ranged_panel(spark, data_dir), flag=None)


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading outside its physically valid range nulled; all rows kept."""
    return ranged_panel(spark, data_dir).select(*KEY, *RANGED)


def fix_pm_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 and PM10 swapped where the fine reading exceeds the coarse one."""
    return C.fix_pm_order(ranged_panel(spark, data_dir)).select(*KEY, "pm2_5", "pm10", "swapped")


def clamp_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative pollutant and index readings raised to zero (on the raw panel)."""
    return C.clamp_negatives(ingest_observations(spark, data_dir)).select(*KEY, *P.NON_NEGATIVE)


def winsorize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact whole-table caps of the eleven capped columns."""
    return C.winsor_caps(ordered_panel(spark, data_dir))


def winsor_caps_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based caps within 0.001 n ranks of the exact ones."""
    return C.winsor_caps_approx(ordered_panel(spark, data_dir))


def capped_panel(spark: SparkSession, data_dir: str, caps: DataFrame | None = None) -> DataFrame:
    """The ordered panel clamped to its winsorizing caps (negatives already cleared)."""
    ordered = C.clamp_negatives(ordered_panel(spark, data_dir))
    caps = caps if caps is not None else C.winsor_caps(ordered)
    return C.apply_caps(ordered, caps)


def write_capped_panel(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Winsorizing job: save the caps table, then the capped panel."""
    caps = C.winsor_caps(C.clamp_negatives(ordered_panel(spark, data_dir)))
    caps.write.mode("overwrite").parquet(f"{out_dir}/winsor_caps")
    saved = spark.read.parquet(f"{out_dir}/winsor_caps")
    capped_panel(spark, data_dir, saved).write.mode("overwrite").parquet(f"{out_dir}/capped_panel")
    return saved


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per rule and column in one aggregate over the panel, laid out long."""
    panel = ingest_observations(spark, data_dir)
    # Keep the raw values beside the ranged ones so one pass counts every rule.
    both = C.null_out_of_range(panel.withColumns({f"raw__{c}": F.col(c) for c in RANGED}))
    aggs = [F.count(F.lit(1)).alias("rows__all")]
    for c, (lo, hi) in P.VALID_RANGES.items():
        aggs.append(F.count_if(C.out_of_range(F.col(f"raw__{c}"), lo, hi)).alias(f"out_of_range__{c}"))
    aggs.append(F.count_if(C.pm_inverted()).alias("pm_swap__pm2_5"))
    for c in P.NON_NEGATIVE:
        aggs.append(F.count_if(F.col(c) < 0).alias(f"negative__{c}"))
    for c in RANGED:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"remaining_null__{c}"))
    wide = both.agg(*aggs)
    names = [a for a in wide.columns]
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n.split("__")[0]).alias("rule"), F.lit(n.split("__")[1]).alias("col"),
                 F.col(n).cast("bigint").alias("hits")) for n in names
    ])).alias("r")).select("r.rule", "r.col", "r.hits")
    return long


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing reading of the capped panel from the nearest rows of the whole panel.

    The search is exact and its cost per row grows with the panel; ``knn_impute_blocked`` is the form for large ones.
    """
    return knn_cells(cut_lineage(capped_panel(spark, data_dir)), KEY)


def impute_by_month(panel: DataFrame) -> DataFrame:
    """``KEY, col, value`` of each missing reading, from the nearest hours of the same city and month."""
    return knn_cells_in_blocks(panel.withColumn("_month", F.date_format("ts", "yyyy-MM")), KEY, ["city", "_month"])


def knn_impute_blocked(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every missing reading of the capped panel with its value; the filled panel is saved under ``out_dir``."""
    out_dir = out_dir or state_dir(spark, "imputed-panel")
    panel = cut_lineage(capped_panel(spark, data_dir))
    cells = cut_lineage(impute_by_month(panel))
    apply_cells(panel, cells, KEY).write.parquet(f"{out_dir}/panel")
    return cells


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full cleaning chain in order; remaining gaps are filled from the nearest hours of the same city and month."""
    panel = C.drop_columns(ingest_observations(spark, data_dir))
    # Finding the caps, filling gaps and the result all read these rows, so they are made once.
    ordered = cut_lineage(C.clamp_negatives(C.fix_pm_order(C.null_out_of_range(panel), flag=None)))
    capped = C.apply_caps(ordered, C.winsor_caps(ordered))
    return cut_lineage(apply_cells(capped, impute_by_month(capped), KEY).dropDuplicates())


def _ranged_sql(panel_sql: str) -> str:
    cols = ",\n  ".join(
        f"CASE WHEN {c} BETWEEN {lo} AND {hi} THEN {c} END AS {c}" for c, (lo, hi) in P.VALID_RANGES.items())
    return f"SELECT * REPLACE (\n  {cols}) FROM ({panel_sql})"


def _oracle_sql():
    from smogcast.plans.panel import OBSERVATION_PANEL_SQL

    ranged = _ranged_sql(OBSERVATION_PANEL_SQL)
    null_sql = f"SELECT station_id, ts, {', '.join(RANGED)} FROM ({ranged})"
    swap = "coalesce(pm2_5 > pm10, false)"
    fix_sql = (f"SELECT station_id, ts, CASE WHEN {swap} THEN pm10 ELSE pm2_5 END AS pm2_5, "
               f"CASE WHEN {swap} THEN pm2_5 ELSE pm10 END AS pm10, {swap} AS swapped FROM ({ranged})")
    clamp_cols = ", ".join(f"CASE WHEN {c} < 0 THEN 0.0 ELSE {c} END AS {c}" for c in P.NON_NEGATIVE)
    clamp_sql = f"SELECT station_id, ts, {clamp_cols} FROM ({OBSERVATION_PANEL_SQL})"
    ordered = (f"SELECT * REPLACE (CASE WHEN {swap} THEN pm10 ELSE pm2_5 END AS pm2_5, "
               f"CASE WHEN {swap} THEN pm2_5 ELSE pm10 END AS pm10) FROM ({ranged})")
    unions = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS col, {i} AS i, {c}::DOUBLE AS v FROM o" for i, c in enumerate(P.WINSOR_COLUMNS))
    winsor_sql = f"""
WITH o AS ({ordered}),
l AS ({unions}),
r AS (SELECT col, i, v, row_number() OVER (PARTITION BY col ORDER BY v) AS rk,
             count(v) OVER (PARTITION BY col) AS n FROM l WHERE v IS NOT NULL),
caps AS (SELECT col, any_value(n) AS n,
                max(CASE WHEN rk = floor(n * 0.005) + 1 THEN v END) AS lower,
                max(CASE WHEN rk = n - floor(n * (1.0::DOUBLE - 0.997::DOUBLE)) THEN v END) AS upper
         FROM r GROUP BY col),
names AS (SELECT DISTINCT col, i FROM l)
SELECT names.col, coalesce(caps.n, 0)::BIGINT AS n, caps.lower, caps.upper,
       (SELECT count(*) FROM l WHERE l.col = names.col AND l.v < caps.lower) AS lower_hits,
       (SELECT count(*) FROM l WHERE l.col = names.col AND l.v > caps.upper) AS upper_hits
FROM names LEFT JOIN caps USING (col) ORDER BY names.i
"""
    audit_parts = ["SELECT 'rows' AS rule, 'all' AS col, count(*) AS hits FROM p"]
    for c, (lo, hi) in P.VALID_RANGES.items():
        audit_parts.append(f"SELECT 'out_of_range', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi})) FROM p")
    audit_parts.append(f"SELECT 'pm_swap', 'pm2_5', count(*) FILTER (WHERE {swap}) FROM q")
    for c in P.NON_NEGATIVE:
        audit_parts.append(f"SELECT 'negative', '{c}', count(*) FILTER (WHERE {c} < 0) FROM q")
    for c in RANGED:
        audit_parts.append(f"SELECT 'remaining_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM q")
    audit_sql = (f"WITH p AS ({OBSERVATION_PANEL_SQL}), q AS ({ranged})\n"
                 + "\nUNION ALL\n".join(audit_parts))
    return null_sql, fix_sql, clamp_sql, winsor_sql, audit_sql


# Reference SQL (DuckDB) for the single cleaning rules, the exact caps and the audit.
(NULL_OUT_OF_RANGE_SQL, FIX_PM_ORDER_SQL, CLAMP_NEGATIVES_SQL, WINSOR_CAPS_SQL,
 CLEANING_AUDIT_SQL) = _oracle_sql()
