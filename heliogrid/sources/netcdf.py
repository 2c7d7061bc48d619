"""Daily gridded NetCDF files, decoded in executor tasks.

Files are read with Spark's ``binaryFile`` source, so listing and placement
are Spark's; each task decodes whole files with a small NumPy reader of the
classic NetCDF layout (CDF-1, CDF-2 and CDF-5) and flattens the cube to one
row per coordinate combination. Fill values become NULL, packed variables
are unpacked with ``scale_factor`` and ``add_offset``, and CF time units
(``days since ...``) are decoded. HDF5-based files are refused with a clear
error unless ``xarray`` is importable on the workers.
"""

from __future__ import annotations

import io
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Classic-format type codes and their big-endian NumPy types.
NC_TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8", 7: ">u1", 8: ">u2", 9: ">u4", 10: ">i8", 11: ">u8"}
# Default fill values of the classic format, by type code, used when a variable declares none.
DEFAULT_FILLS = {1: -127, 3: -32767, 4: -2147483647, 5: 9.9692099683868690e36, 6: 9.9692099683868690e36,
                 7: 255, 8: 65535, 9: 4294967295, 10: -9223372036854775806, 11: 18446744073709551614}
_TAG_DIMENSION, _TAG_VARIABLE, _TAG_ATTRIBUTE = 10, 11, 12
_HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"
_TIME_UNITS = {"days": 86400.0, "day": 86400.0, "hours": 3600.0, "hour": 3600.0, "minutes": 60.0,
               "minute": 60.0, "seconds": 1.0, "second": 1.0}


class NetCDFFormatError(ValueError):
    """The bytes are not a NetCDF file this reader can decode."""


class _Header:
    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0
        if buf[:3] != b"CDF":
            if buf[:8] == _HDF5_SIGNATURE:
                raise NetCDFFormatError("HDF5-based NetCDF-4 file: install xarray with an HDF5 engine to decode it")
            raise NetCDFFormatError("not a NetCDF file (bad magic bytes)")
        self.version = buf[3]
        if self.version not in (1, 2, 5):
            raise NetCDFFormatError(f"unsupported NetCDF classic version {self.version}")
        self.pos = 4
        self.numrecs = self._size()
        self.dims = self._dims()
        self.attrs = self._attrs()
        self.vars = self._vars()

    def _int(self) -> int:
        v = struct.unpack_from(">i", self.buf, self.pos)[0]
        self.pos += 4
        return v

    def _size(self) -> int:
        if self.version == 5:
            v = struct.unpack_from(">q", self.buf, self.pos)[0]
            self.pos += 8
            return v
        return self._int()

    def _offset(self) -> int:
        if self.version == 1:
            return self._int()
        v = struct.unpack_from(">q", self.buf, self.pos)[0]
        self.pos += 8
        return v

    def _name(self) -> str:
        n = self._size()
        s = self.buf[self.pos:self.pos + n].decode("utf-8")
        self.pos += n + (-n % 4)
        return s

    def _list(self, tag: int) -> int:
        found = self._int()
        count = self._size()
        if found == 0 and count == 0:
            return 0
        if found != tag:
            raise NetCDFFormatError(f"malformed header: expected list tag {tag}, found {found}")
        return count

    def _dims(self) -> list[tuple[str, int]]:
        return [(self._name(), self._size()) for _ in range(self._list(_TAG_DIMENSION))]

    def _attrs(self) -> dict:
        out = {}
        for _ in range(self._list(_TAG_ATTRIBUTE)):
            name = self._name()
            code = self._int()
            n = self._size()
            width = np.dtype(NC_TYPES[code]).itemsize
            raw = self.buf[self.pos:self.pos + n * width]
            self.pos += n * width + (-(n * width) % 4)
            if code == 2:
                out[name] = raw.decode("utf-8", errors="replace").rstrip("\x00")
            else:
                vals = np.frombuffer(raw, dtype=NC_TYPES[code])
                out[name] = vals[0].item() if n == 1 else vals
        return out

    def _vars(self) -> dict:
        out = {}
        for _ in range(self._list(_TAG_VARIABLE)):
            name = self._name()
            dimids = [self._size() for _ in range(self._size())]
            attrs = self._attrs()
            code = self._int()
            vsize = self._size()
            begin = self._offset()
            out[name] = {"dimids": dimids, "attrs": attrs, "type": code, "vsize": vsize, "begin": begin}
        return out


def _read_variable(h: _Header, name: str) -> np.ndarray:
    v = h.vars[name]
    dtype = np.dtype(NC_TYPES[v["type"]])
    shape = [h.dims[i][1] for i in v["dimids"]]
    is_record = bool(v["dimids"]) and h.dims[v["dimids"][0]][1] == 0
    if not is_record:
        count = int(np.prod(shape)) if shape else 1
        return np.frombuffer(h.buf, dtype=dtype, count=count, offset=v["begin"]).reshape(shape)
    record_vars = [x for x in h.vars.values() if x["dimids"] and h.dims[x["dimids"][0]][1] == 0]
    per_record = int(np.prod(shape[1:])) if len(shape) > 1 else 1
    if len(record_vars) == 1:
        stride = per_record * dtype.itemsize
    else:
        stride = sum(x["vsize"] for x in record_vars)
    recs = []
    for r in range(h.numrecs):
        recs.append(np.frombuffer(h.buf, dtype=dtype, count=per_record, offset=v["begin"] + r * stride))
    return np.concatenate(recs).reshape([h.numrecs] + shape[1:]) if recs else np.empty([0] + shape[1:], dtype)


def _unpack(values: np.ndarray, attrs: dict, code: int) -> np.ndarray:
    """Mask fill and missing values as NaN, then apply scale and offset, as doubles."""
    out = values.astype("f8")
    fill = attrs.get("_FillValue", DEFAULT_FILLS.get(code))
    mask = np.zeros(out.shape, dtype=bool)
    for marker in (fill, attrs.get("missing_value")):
        if marker is None:
            continue
        for m in np.atleast_1d(marker):
            m = float(m)
            mask |= np.isnan(out) if np.isnan(m) else (values == np.array(m).astype(values.dtype))
    out[mask] = np.nan
    scale = attrs.get("scale_factor")
    offset = attrs.get("add_offset")
    if scale is not None:
        out = out * float(scale)
    if offset is not None:
        out = out + float(offset)
    return out


def decode_time(values: np.ndarray, units: str | None) -> np.ndarray:
    """CF ``<unit> since <epoch>`` values to datetime64[us] (UTC)."""
    if not units:
        raise NetCDFFormatError("time variable has no units")
    m = re.match(r"\s*(\w+)\s+since\s+(.+?)\s*$", units)
    if not m or m.group(1).lower() not in _TIME_UNITS:
        raise NetCDFFormatError(f"unsupported time units {units!r}")
    epoch_text = m.group(2).replace("T", " ").replace("Z", "").strip()
    epoch = pd.Timestamp(epoch_text)
    if epoch.tzinfo is not None:
        epoch = epoch.tz_convert("UTC").tz_localize(None)
    seconds = np.asarray(values, dtype="f8") * _TIME_UNITS[m.group(1).lower()]
    micros = np.round(seconds * 1e6).astype("i8")
    return (np.datetime64(epoch.to_datetime64(), "us") + micros.astype("timedelta64[us]"))


def decode_netcdf(buf: bytes, variables: list[str]) -> pd.DataFrame:
    """Flatten one file to rows of (time, lat, lon, variables...); NaN marks a missing value.

    Spark's Arrow conversion turns those NaN into NULL.
    """
    h = _Header(buf)
    dim_names = [d[0] for d in h.dims]
    coords = {}
    for c in ("time", "lat", "lon"):
        if c not in h.vars:
            raise NetCDFFormatError(f"file has no {c!r} coordinate variable")
        raw = _read_variable(h, c)
        coords[c] = raw
    times = decode_time(_unpack(coords["time"], h.vars["time"]["attrs"], h.vars["time"]["type"]),
                        h.vars["time"]["attrs"].get("units"))
    lats = coords["lat"].astype("f8")
    lons = coords["lon"].astype("f8")
    nt, ny, nx = len(times), len(lats), len(lons)
    ti, yi, xi = np.meshgrid(np.arange(nt), np.arange(ny), np.arange(nx), indexing="ij")
    out = {"time": times[ti.ravel()], "lat": lats[yi.ravel()], "lon": lons[xi.ravel()]}
    want = ("time", "lat", "lon")
    for name in variables:
        v = h.vars.get(name)
        if v is None:
            out[name] = np.full(nt * ny * nx, np.nan)
            continue
        order = [dim_names[i] for i in v["dimids"]]
        if sorted(order) != sorted(want):
            raise NetCDFFormatError(f"variable {name!r} has dimensions {order}, expected time, lat, lon")
        data = _unpack(_read_variable(h, name), v["attrs"], v["type"])
        data = np.transpose(data, [order.index(d) for d in want])
        out[name] = data.reshape(-1)
    return pd.DataFrame(out)


def _decode_with_xarray(buf: bytes, variables: list[str]) -> pd.DataFrame:
    import xarray as xr

    ds = xr.open_dataset(io.BytesIO(buf))
    held = [v for v in variables if v in ds.data_vars]
    flat = ds[["time", "lat", "lon", *held]].to_dataframe().reset_index()
    return flat.reindex(columns=["time", "lat", "lon", *variables])


def decode_file(buf: bytes, variables: list[str]) -> pd.DataFrame:
    """Decode classic files with the built-in reader; hand HDF5 files to xarray when available."""
    if buf[:8] == _HDF5_SIGNATURE:
        try:
            return _decode_with_xarray(buf, variables)
        except ImportError as exc:
            raise NetCDFFormatError(
                "HDF5-based NetCDF-4 file: install xarray with an HDF5 engine to decode it"
            ) from exc
    return decode_netcdf(buf, variables)


def file_variables(buf: bytes) -> list[str]:
    """Names of the gridded (non-coordinate) variables of a file, in file order."""
    if buf[:8] == _HDF5_SIGNATURE:
        try:
            import xarray as xr
        except ImportError:
            pass  # the header reader says what is missing
        else:
            return [str(n) for n, v in xr.open_dataset(io.BytesIO(buf)).data_vars.items() if v.ndim == 3]
    h = _Header(buf)
    return [n for n, v in h.vars.items() if n not in ("time", "lat", "lon") and len(v["dimids"]) == 3]


def output_schema(variables: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("time", T.TimestampType()), T.StructField("lat", T.DoubleType()),
         T.StructField("lon", T.DoubleType())]
        + [T.StructField(v, T.DoubleType()) for v in variables]
    )


def discover_variables(spark: SparkSession, paths: list[str]) -> list[str]:
    """Gridded variables that any of the files holds, each once, read in tasks."""
    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for content in b["content"]:
                found = file_variables(bytes(content))
                yield pd.DataFrame({"name": found, "place": range(len(found))})

    files = spark.read.format("binaryFile").load(paths).select("content")
    found = files.mapInPandas(names, "name string, place int").groupBy("name").agg(F.min("place").alias("place"))
    return [r["name"] for r in found.orderBy("place", "name").collect()]


def read_netcdf_files(spark: SparkSession, paths: list[str] | str, variables: list[str] | None = None) -> DataFrame:
    """Decode NetCDF files into one row per (time, lat, lon) with the chosen variables.

    ``variables`` defaults to those of all the files; a file without one gives NULL. Decoding runs in
    ``mapInPandas`` tasks, a few files at a time.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("no NetCDF files given")
    names = list(variables) if variables is not None else discover_variables(spark, paths)
    schema = output_schema(names)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for content in b["content"]:
                yield decode_file(bytes(content), names)

    files = spark.read.format("binaryFile").load(paths).select("content")
    return files.mapInPandas(decode, schema)


def netcdf_scan(spark: SparkSession, directory: str, variables: list[str] | None = None) -> DataFrame:
    """Decode every ``.nc`` file under ``directory``."""
    from heliogrid.sources.store import list_files

    paths = list_files(spark, directory, ".nc")
    if not paths:
        return spark.createDataFrame([], output_schema(list(variables or [])))
    return read_netcdf_files(spark, paths, variables).where(F.col("time").isNotNull())
