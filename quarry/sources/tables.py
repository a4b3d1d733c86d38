"""Declared schemas of the raw input tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so types never depend on inference and a
changed upstream file fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 24 product holding flags of the monthly customer panel, in table column order.
# A product's index (0-23) is its position in this list.
PRODUCT_FLAGS = [
    "ind_ahor_fin_ult1", "ind_aval_fin_ult1", "ind_cco_fin_ult1", "ind_cder_fin_ult1",
    "ind_cno_fin_ult1", "ind_ctju_fin_ult1", "ind_ctma_fin_ult1", "ind_ctop_fin_ult1",
    "ind_ctpp_fin_ult1", "ind_deco_fin_ult1", "ind_deme_fin_ult1", "ind_dela_fin_ult1",
    "ind_ecue_fin_ult1", "ind_fond_fin_ult1", "ind_hip_fin_ult1", "ind_plan_fin_ult1",
    "ind_pres_fin_ult1", "ind_reca_fin_ult1", "ind_tjcr_fin_ult1", "ind_valo_fin_ult1",
    "ind_viv_fin_ult1", "ind_nomina_ult1", "ind_nom_pens_ult1", "ind_recibo_ult1",
]

_PANEL_ATTRIBUTES = (
    "fecha_dato DATE, ncodpers BIGINT, ind_empleado STRING, pais_residencia STRING, sexo STRING, "
    "age STRING, fecha_alta DATE, ind_nuevo INT, antiguedad STRING, indrel INT, ult_fec_cli_1t DATE, "
    "indrel_1mes STRING, tiprel_1mes STRING, indresi STRING, indext STRING, conyuemp STRING, "
    "canal_entrada STRING, indfall STRING, tipodom INT, cod_prov INT, nomprov STRING, "
    "ind_actividad_cliente INT, renta DOUBLE, segmento STRING"
)

SCHEMAS = {
    "incidents": "id BIGINT, location STRING, fault_severity INT",
    "incident_severity": "id BIGINT, severity_type STRING, line_no BIGINT",
    "incident_events": "id BIGINT, event_type STRING",
    "incident_resources": "id BIGINT, resource_type STRING",
    "incident_logs": "id BIGINT, log_feature STRING, volume INT",
    "panel_months": _PANEL_ATTRIBUTES + ", " + ", ".join(f"{c} INT" for c in PRODUCT_FLAGS),
    "reviews": "id STRING, subset STRING, review STRING, sentiment INT",
    "search_pairs": (
        "id BIGINT, query STRING, product_title STRING, product_description STRING, "
        "median_relevance INT, relevance_variance DOUBLE"
    ),
    "stores": (
        "store BIGINT, store_type STRING, assortment STRING, competition_distance DOUBLE, "
        "competition_open_since_month INT, competition_open_since_year INT, promo2 INT, "
        "promo2_since_week INT, promo2_since_year INT, promo_interval STRING"
    ),
    "store_days": (
        "store BIGINT, day_of_week INT, sale_date DATE, sales BIGINT, customers INT, open INT, "
        "promo INT, state_holiday STRING, school_holiday INT, row_id BIGINT"
    ),
    "doc_files": (
        "path STRING, name STRING, ext STRING, size_bytes BIGINT, modified TIMESTAMP_NTZ, content BINARY"
    ),
    "char_boxes": (
        "image_id BIGINT, box_id BIGINT, parent_id BIGINT, x1 INT, y1 INT, x2 INT, y2 INT, "
        "guesses ARRAY<STRING>"
    ),
    "rain_readings": (
        "id BIGINT, minutes_past INT, radar_distance DOUBLE, ref DOUBLE, ref_10th DOUBLE, ref_50th DOUBLE, "
        "ref_90th DOUBLE, expected DOUBLE"
    ),
    "listings": "id BIGINT, category STRING, brand STRING, condition INT, description STRING, price DOUBLE",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def growing(df: DataFrame) -> DataFrame:
    """``df``, never to be sent whole to every task when it is joined: such a join sorts and merges.

    Spark judges a table by the size of its compressed files and by a fixed guess for each array, which may be
    a hundred times too low. It would gather rows that grow with the input in the driver's memory.
    """
    return df.hint("merge")


def spread(df: DataFrame) -> DataFrame:
    """Rows spread over at least the cluster's parallelism before CPU-heavy per-row work.

    A large table arrives in many file splits and is left as it is; a table held in a few
    unsplittable files (one Parquet row group) would otherwise be tokenised by one task, so it is
    repartitioned round-robin first.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
