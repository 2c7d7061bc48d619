"""One variable of a chunked Zarr (v2) cube, read lazily.

The consolidated metadata and the 1-D coordinate arrays are small and are
read first; the window is turned into index ranges, and only the chunks
overlapping it become rows of a chunk-key DataFrame. Executor tasks read and
decompress those chunks and emit the cells inside the window, so chunks
wholly outside it are never opened.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.sources.netcdf import decode_time

_COMPRESSORS = {None, "zlib", "gzip"}


def _filesystem(uri: str):
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def _read_bytes(uri: str) -> bytes | None:
    filesystem, path = _filesystem(uri)
    try:
        with filesystem.open_input_stream(path) as f:
            return f.read()
    except FileNotFoundError:
        return None


def _decompress(raw: bytes, compressor: dict | None) -> bytes:
    cid = compressor.get("id") if compressor else None
    if cid not in _COMPRESSORS:
        raise ValueError(f"unsupported Zarr compressor {cid!r}; supported: raw, zlib, gzip")
    if cid == "zlib":
        return zlib.decompress(raw)
    if cid == "gzip":
        return zlib.decompress(raw, 16 + zlib.MAX_WBITS)
    return raw


def _fill_value(meta: dict):
    fv = meta.get("fill_value")
    if isinstance(fv, str):
        return float(fv)  # "NaN", "Infinity" and "-Infinity" are written as text
    return fv


def _read_array(store: str, name: str, meta: dict) -> np.ndarray:
    """Read a whole (small) array, chunk by chunk."""
    shape, chunks = meta["shape"], meta["chunks"]
    dtype = np.dtype(meta["dtype"])
    out = np.full(shape, _fill_value(meta) if _fill_value(meta) is not None else 0, dtype=dtype)
    grid = [range((s + c - 1) // c) for s, c in zip(shape, chunks)]
    sep = meta.get("dimension_separator", ".")
    for key in np.ndindex(*[len(g) for g in grid]):
        raw = _read_bytes(f"{store}/{name}/{sep.join(str(k) for k in key)}")
        if raw is None:
            continue
        block = np.frombuffer(_decompress(raw, meta.get("compressor")), dtype=dtype).reshape(chunks, order=meta.get("order", "C"))
        sl = tuple(slice(k * c, min((k + 1) * c, s)) for k, c, s in zip(key, chunks, shape))
        out[sl] = block[tuple(slice(0, x.stop - x.start) for x in sl)]
    return out


def _window_indices(values: np.ndarray, lo, hi) -> np.ndarray:
    mask = np.ones(len(values), dtype=bool)
    if lo is not None:
        mask &= values >= lo
    if hi is not None:
        mask &= values <= hi
    return np.nonzero(mask)[0]


def read_zarr_window(spark: SparkSession, store: str, variable: str, time_range=(None, None),
                     lat_range=(None, None), lon_range=(None, None)) -> DataFrame:
    """Cells of ``variable`` inside an inclusive time, latitude and longitude window.

    Rows: time, lat, lon and the value widened to double, unpacked by the
    variable's scale and offset, and NULL where the fill value (or NaN) is stored. A window outside the cube gives no rows.
    """
    store = store.rstrip("/")
    consolidated = json.loads(_read_bytes(f"{store}/.zmetadata"))["metadata"]
    meta = consolidated[f"{variable}/.zarray"]
    attrs = consolidated.get(f"{variable}/.zattrs", {})
    dims = attrs.get("_ARRAY_DIMENSIONS", ["time", "lat", "lon"])
    if sorted(dims) != ["lat", "lon", "time"]:
        raise ValueError(f"{variable} has dimensions {dims}, expected time, lat, lon")
    coords = {d: _read_array(store, d, consolidated[f"{d}/.zarray"]) for d in dims}
    time_units = consolidated.get("time/.zattrs", {}).get("units")
    times = decode_time(coords["time"], time_units)
    t0 = np.datetime64(pd.Timestamp(time_range[0]).to_datetime64(), "us") if time_range[0] is not None else None
    t1 = np.datetime64(pd.Timestamp(time_range[1]).to_datetime64(), "us") if time_range[1] is not None else None
    wanted = {
        "time": _window_indices(times, t0, t1),
        "lat": _window_indices(coords["lat"].astype("f8"), *lat_range),
        "lon": _window_indices(coords["lon"].astype("f8"), *lon_range),
    }
    chunks = dict(zip(dims, meta["chunks"]))
    chunk_ids = [sorted({int(i) // chunks[d] for i in wanted[d]}) for d in dims]
    schema = T.StructType([
        T.StructField("time", T.TimestampType()), T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()), T.StructField(variable, T.DoubleType()),
    ])
    if any(len(c) == 0 for c in chunk_ids):
        return spark.createDataFrame([], schema)
    keys = spark.range(1).select(F.explode(F.array(*[F.lit(i) for i in chunk_ids[0]])).alias("k0"))
    keys = keys.select("*", F.explode(F.array(*[F.lit(i) for i in chunk_ids[1]])).alias("k1"))
    keys = keys.select("*", F.explode(F.array(*[F.lit(i) for i in chunk_ids[2]])).alias("k2"))
    n_chunks = len(chunk_ids[0]) * len(chunk_ids[1]) * len(chunk_ids[2])
    keys = keys.repartition(max(1, min(n_chunks, spark.sparkContext.defaultParallelism * 4)))

    shape = meta["shape"]
    dtype = np.dtype(meta["dtype"])
    fill = _fill_value(meta)
    absent = [np.array(v).astype(dtype) for v in (fill, attrs.get("_FillValue"), attrs.get("missing_value"))
              if v is not None and not np.isnan(float(v))]
    scale, offset = float(attrs.get("scale_factor", 1.0)), float(attrs.get("add_offset", 0.0))
    sep = meta.get("dimension_separator", ".")
    order = meta.get("order", "C")
    compressor = meta.get("compressor")
    masks = {d: np.isin(np.arange(shape[i]), wanted[d]) for i, d in enumerate(dims)}
    axis_values = {"time": times, "lat": coords["lat"].astype("f8"), "lon": coords["lon"].astype("f8")}
    csize = meta["chunks"]

    def read_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for k in zip(b["k0"], b["k1"], b["k2"]):
                raw = _read_bytes(f"{store}/{variable}/{sep.join(str(int(x)) for x in k)}")
                if raw is None:  # a chunk that holds only the fill value may be left out
                    block = np.full(csize, np.nan) if fill is None else np.full(csize, fill, dtype)
                else:
                    block = np.frombuffer(_decompress(raw, compressor), dtype=dtype).reshape(csize, order=order)
                idx = [np.arange(int(k[i]) * csize[i], min((int(k[i]) + 1) * csize[i], shape[i])) for i in range(3)]
                idx = [ix[masks[dims[i]][ix]] for i, ix in enumerate(idx)]
                if any(len(ix) == 0 for ix in idx):
                    continue
                stored = block[np.ix_(*[ix - int(k[i]) * csize[i] for i, ix in enumerate(idx)])]
                local = stored.astype("f8") * scale + offset
                for value in absent:  # compared as stored, before any rounding to double
                    local[stored == value] = np.nan
                grids = np.meshgrid(*idx, indexing="ij")
                cols = {d: axis_values[d][g.ravel()] for d, g in zip(dims, grids)}
                yield pd.DataFrame({"time": cols["time"], "lat": cols["lat"], "lon": cols["lon"], variable: local.ravel()})

    return keys.mapInPandas(read_chunks, schema)
