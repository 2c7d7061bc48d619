"""Grid kinds, metric lists and table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

GEOS = "geos"
FLUX = "flux"
KINDS = (GEOS, FLUX)

# Input tables holding the flattened daily grids, by kind.
GRID_TABLES = {GEOS: "geos_grid", FLUX: "flux_grid"}

# Every variable of a daily meteorology file, in file order.
GEOS_VARIABLES = [
    "T2M", "T10M", "WS2M", "WS10M", "PRECTOTCORR", "RH2M", "CDD0", "CDD10",
    "PS", "QV2M", "TS", "T2M_MAX", "T2M_MIN", "T2MDEW", "WS50M",
]
# Every variable of a daily irradiance file, in file order.
FLUX_VARIABLES = [
    "TOA_SW_DWN", "CLRSKY_SFC_LW_DWN", "ALLSKY_SFC_LW_DWN", "CLRSKY_SFC_SW_DWN",
    "ALLSKY_SFC_SW_DWN", "ALLSKY_KT", "ALLSKY_SFC_SW_DIFF",
]
GRID_VARIABLES = {GEOS: GEOS_VARIABLES, FLUX: FLUX_VARIABLES}

# Metrics kept in the month-partitioned readings tables, in table order.
GEOS_TABLE_METRICS = ["T2M", "T10M", "WS2M", "WS10M", "PRECTOTCORR", "RH2M", "CDD0", "CDD10"]
FLUX_TABLE_METRICS = [
    "TOA_SW_DWN", "CLRSKY_SFC_LW_DWN", "ALLSKY_SFC_LW_DWN", "CLRSKY_SFC_SW_DWN", "ALLSKY_SFC_SW_DWN",
]
TABLE_METRICS = {GEOS: GEOS_TABLE_METRICS, FLUX: FLUX_TABLE_METRICS}

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])


def readings_schema(kind: str, with_dt: bool = True) -> T.StructType:
    """Schema of a readings table: coordinates, time, chosen metrics and the month ``dt``."""
    fields = [
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("time", T.TimestampType()),
    ] + [T.StructField(m, T.DoubleType()) for m in TABLE_METRICS[check_kind(kind)]]
    if with_dt:
        fields.append(T.StructField("dt", T.DateType()))
    return T.StructType(fields)


def grid_schema(kind: str) -> T.StructType:
    """Schema of a flattened daily grid with every variable of its kind."""
    return T.StructType(
        [
            T.StructField("time", T.TimestampType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
        ]
        + [T.StructField(v, T.DoubleType()) for v in GRID_VARIABLES[check_kind(kind)]]
    )


CITIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("city_ascii", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("admin_name", T.StringType()),
        T.StructField("capital", T.StringType()),
        T.StructField("population", T.DoubleType()),
    ]
)


def check_kind(kind: str) -> str:
    """Reject anything but the two known grid kinds."""
    if kind not in KINDS:
        raise ValueError(f"unknown grid kind {kind!r}; expected one of {KINDS}")
    return kind
