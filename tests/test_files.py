"""Gridded file decoding: NetCDF classic files and Zarr cubes written by the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import struct
import zlib

import numpy as np
import pytest

from heliogrid.sources.netcdf import NetCDFFormatError, decode_netcdf, read_netcdf_files
from heliogrid.sources.zarr import read_zarr_window


def _name(s):
    b = s.encode()
    return struct.pack(">i", len(b)) + b + b"\x00" * (-len(b) % 4)


def _attrs(items):
    if not items:
        return struct.pack(">ii", 0, 0)
    out = struct.pack(">ii", 12, len(items))
    for name, code, payload, n in items:
        out += _name(name) + struct.pack(">ii", code, n) + payload + b"\x00" * (-len(payload) % 4)
    return out


def _cdf1(lats, lons, days, t2m, packed):
    """A CDF-1 file: unlimited time, a float T2M with a fill value, a packed short WS2M, an extra EXTRA."""
    dims = [("time", 0), ("lat", len(lats)), ("lon", len(lons))]
    nt = len(days)
    units = b"hours since 2022-01-01 00:00:00"
    recs = [
        ("time", [0], _attrs([("units", 2, units, len(units))]), 6, [np.array([d], ">f8").tobytes() for d in days]),
        ("T2M", [0, 1, 2], _attrs([("_FillValue", 5, np.array([-9999.0], ">f4").tobytes(), 1)]), 5,
         [t2m[i].astype(">f4").tobytes() for i in range(nt)]),
        ("WS2M", [0, 1, 2], _attrs([("scale_factor", 5, np.array([0.5], ">f4").tobytes(), 1),
                                    ("add_offset", 5, np.array([10.0], ">f4").tobytes(), 1),
                                    ("_FillValue", 3, np.array([-1], ">i2").tobytes() + b"\x00\x00", 1)]), 3,
         [packed[i].astype(">i2").tobytes() for i in range(nt)]),
        ("EXTRA", [0, 1, 2], _attrs([]), 5, [np.ones((len(lats), len(lons)), ">f4").tobytes() for _ in range(nt)]),
    ]
    fixed = [("lat", [1], _attrs([]), 6, np.asarray(lats, ">f8").tobytes()),
             ("lon", [2], _attrs([]), 6, np.asarray(lons, ">f8").tobytes())]

    def pad(b):
        return b + b"\x00" * (-len(b) % 4)

    def header(begins):
        h = b"CDF\x01" + struct.pack(">i", nt)
        h += struct.pack(">ii", 10, 3) + b"".join(_name(n) + struct.pack(">i", s) for n, s in dims)
        h += struct.pack(">ii", 0, 0) + struct.pack(">ii", 11, len(fixed) + len(recs))
        for (name, dimids, attrs, code, data), b in zip(fixed + recs, begins):
            size = len(data) if isinstance(data, bytes) else len(pad(data[0]))
            h += _name(name) + struct.pack(">i", len(dimids)) + b"".join(struct.pack(">i", d) for d in dimids)
            h += attrs + struct.pack(">iii", code, size + (-size % 4), b)
        return h

    n = len(fixed) + len(recs)
    hsize = len(header([0] * n))
    begins, pos = [], hsize
    for _, _, _, _, data in fixed:
        begins.append(pos)
        pos += len(pad(data))
    rec_start = pos
    offset = 0
    for _, _, _, _, data in recs:
        begins.append(rec_start + offset)
        offset += len(pad(data[0]))
    body = b"".join(pad(d) for *_, d in fixed)
    for i in range(nt):
        body += b"".join(pad(data[i]) for *_, data in recs)
    return header(begins) + body


def test_netcdf_record_file_decodes_fill_packing_and_time(spark, scratch):
    lats, lons = np.array([44.0, 44.5]), np.array([17.5, 18.125, 18.75])
    t2m = np.arange(12, dtype="f4").reshape(2, 2, 3) + 270
    t2m[1, 1, 2] = -9999.0
    packed = np.arange(12, dtype="i2").reshape(2, 2, 3)
    packed[0, 0, 0] = -1
    path = os.path.join(scratch, "power_901_daily_20220101_geos5124_utc.nc")
    with open(path, "wb") as f:
        f.write(_cdf1(lats, lons, [0.0, 24.0], t2m, packed))
    rows = read_netcdf_files(spark, [path], ["T2M", "WS2M", "EXTRA"]).collect()
    assert len(rows) == 12
    by_key = {(r["time"], r["lat"], r["lon"]): r for r in rows}
    first = by_key[(dt.datetime(2022, 1, 1), 44.0, 17.5)]
    assert first["T2M"] == 270.0 and first["WS2M"] is None and first["EXTRA"] == 1.0
    last = by_key[(dt.datetime(2022, 1, 2), 44.5, 18.75)]
    assert last["T2M"] is None and last["WS2M"] == pytest.approx(11 * 0.5 + 10.0)
    assert by_key[(dt.datetime(2022, 1, 1), 44.0, 18.125)]["WS2M"] == pytest.approx(10.5)


def test_netcdf_variables_of_every_file_are_kept(spark, scratch):
    lats, lons = np.array([44.0, 44.5]), np.array([17.5, 18.125, 18.75])
    cube = np.ones((1, 2, 3))
    whole = _cdf1(lats, lons, [24.0], cube, cube)
    # the first day has neither EXTRA nor WS2M, but one of its own
    first = _cdf1(lats, lons, [0.0], cube, cube).replace(b"EXTRA", b"OTHER").replace(b"WS2M", b"WS9M")
    paths = [os.path.join(scratch, name) for name in ("day1.nc", "day2.nc")]
    for path, content in zip(paths, (first, whole)):
        with open(path, "wb") as f:
            f.write(content)
    rows = read_netcdf_files(spark, paths)
    assert sorted(rows.columns) == ["EXTRA", "OTHER", "T2M", "WS2M", "WS9M", "lat", "lon", "time"]
    got = {(r["time"].day, r["EXTRA"], r["OTHER"], r["WS2M"], r["WS9M"]) for r in rows.collect()}
    assert got == {(1, None, 1.0, None, 10.5), (2, 1.0, None, 10.5, None)}


def test_netcdf_refuses_other_formats_clearly():
    with pytest.raises(NetCDFFormatError, match="HDF5"):
        decode_netcdf(b"\x89HDF\r\n\x1a\n" + b"\x00" * 64, ["T2M"])
    with pytest.raises(NetCDFFormatError, match="not a NetCDF"):
        decode_netcdf(b"PAR1garbage", ["T2M"])


def _zarr_store(root, cube, fill):
    os.makedirs(f"{root}/T2M", exist_ok=True)
    nt, ny, nx = cube.shape
    chunks = (2, 2, 2)
    meta = {".zgroup": {"zarr_format": 2}}
    for k0 in range((nt + 1) // 2):
        for k1 in range((ny + 1) // 2):
            for k2 in range((nx + 1) // 2):
                block = np.full(chunks, fill, dtype="<f4")
                part = cube[k0 * 2:(k0 + 1) * 2, k1 * 2:(k1 + 1) * 2, k2 * 2:(k2 + 1) * 2]
                block[:part.shape[0], :part.shape[1], :part.shape[2]] = part
                with open(f"{root}/T2M/{k0}.{k1}.{k2}", "wb") as f:
                    f.write(zlib.compress(block.tobytes()))
    axes = {"time": np.arange(nt, dtype="<f8"), "lat": 40.0 + 0.5 * np.arange(ny), "lon": 10.0 + np.arange(nx, dtype="<f8")}
    for name, values in axes.items():
        os.makedirs(f"{root}/{name}", exist_ok=True)
        with open(f"{root}/{name}/0", "wb") as f:
            f.write(values.astype("<f8").tobytes())
        meta[f"{name}/.zarray"] = {"zarr_format": 2, "shape": [len(values)], "chunks": [len(values)], "dtype": "<f8",
                                  "fill_value": None, "order": "C", "compressor": None, "filters": None}
        meta[f"{name}/.zattrs"] = {"_ARRAY_DIMENSIONS": [name]}
    meta["time/.zattrs"]["units"] = "days since 2022-03-01"
    meta["T2M/.zarray"] = {"zarr_format": 2, "shape": list(cube.shape), "chunks": list(chunks), "dtype": "<f4",
                           "fill_value": fill, "order": "C", "compressor": {"id": "zlib", "level": 1}, "filters": None}
    meta["T2M/.zattrs"] = {"_ARRAY_DIMENSIONS": ["time", "lat", "lon"]}
    with open(f"{root}/.zmetadata", "w") as f:
        json.dump({"metadata": meta, "zarr_consolidated_format": 1}, f)


def test_zarr_window_reads_only_overlapping_chunks(spark, scratch):
    cube = np.arange(5 * 3 * 3, dtype="f4").reshape(5, 3, 3)
    cube[4, 2, 2] = -1.0
    store = os.path.join(scratch, "cube.zarr")
    _zarr_store(store, cube, -1.0)
    everything = read_zarr_window(spark, store, "T2M").collect()
    assert len(everything) == 45
    assert sum(r["T2M"] is None for r in everything) == 1
    # a chunk wholly outside the window is corrupted: the window never opens it
    with open(f"{store}/T2M/0.0.0", "wb") as f:
        f.write(b"not zlib")
    window = read_zarr_window(spark, store, "T2M", ("2022-03-03", "2022-03-05"), (40.5, 41.0), (11.0, 12.0)).collect()
    assert len(window) == 3 * 2 * 2
    got = {(r["time"].day, r["lat"], r["lon"]): r["T2M"] for r in window}
    assert got[(3, 40.5, 11.0)] == float(cube[2, 1, 1]) and got[(5, 41.0, 12.0)] is None
    assert read_zarr_window(spark, store, "T2M", ("2030-01-01", None)).count() == 0


def test_zarr_packed_values_and_absent_chunks(spark, scratch):
    def array(shape, chunks, dtype, fill):
        return {"zarr_format": 2, "shape": shape, "chunks": chunks, "dtype": dtype, "fill_value": fill,
                "order": "C", "compressor": None, "filters": None}

    axes = {"time": np.array([0], "<f8"), "lat": np.array([1.0, 2.0]), "lon": np.array([5.0, 6.0])}
    meta = {f"{d}/.zarray": array([len(v)], [len(v)], "<f8", None) for d, v in axes.items()}
    meta |= {
        "time/.zattrs": {"units": "days since 2022-01-01"},
        "T/.zarray": array([1, 2, 2], [1, 1, 2], "<i2", -99),
        "T/.zattrs": {"_ARRAY_DIMENSIONS": ["time", "lat", "lon"], "scale_factor": 0.1, "add_offset": 1.0},
        "F/.zarray": array([1, 2, 2], [1, 1, 2], "<f4", -999.9),
        "F/.zattrs": {"_ARRAY_DIMENSIONS": ["time", "lat", "lon"]},
    }
    files = {f"{d}/0": v for d, v in axes.items()}
    files |= {"T/0.0.0": np.array([50, -99], "<i2"), "F/0.0.0": np.array([1.5, -999.9], "<f4")}
    for name, values in files.items():  # the second chunk of both variables is absent
        os.makedirs(os.path.dirname(f"{scratch}/cube/{name}"), exist_ok=True)
        with open(f"{scratch}/cube/{name}", "wb") as f:
            f.write(values.tobytes())
    with open(f"{scratch}/cube/.zmetadata", "w") as f:
        json.dump({"metadata": meta}, f)
    for name, expected in (("T", 6.0), ("F", 1.5)):
        got = {(r["lat"], r["lon"]): r[name] for r in read_zarr_window(spark, f"{scratch}/cube", name).collect()}
        assert got.pop((1.0, 5.0)) == pytest.approx(expected)
        assert len(got) == 3 and all(v is None or np.isnan(v) for v in got.values())
