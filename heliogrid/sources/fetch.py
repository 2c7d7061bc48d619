"""Downloading daily source files, in executor tasks.

Spark's driver builds only the manifest of (day, kind, url) from a URL template;
tasks fetch the files in parallel, each with a connect and a read timeout,
follow redirects, and write what they get under a destination folder. A day
the source does not have yet (any non-200 reply) is reported, never fatal.
"""

from __future__ import annotations

import http.client
import os
import urllib.parse
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.functions.calendar import day_range
from heliogrid.sources.tables import read_grid

# Timeouts of one download in seconds: establishing the connection, then each read.
CONNECT_TIMEOUT_S = 20.0
READ_TIMEOUT_S = 200.0
MAX_REDIRECTS = 5

# Where the archive keeps the daily file of each kind.
ARCHIVE_FILES = {
    schemas.GEOS: "v9/daily/{year}/{month}/power_901_daily_{ymd}_geos5124_utc.nc",
    schemas.FLUX: "v9/daily/{year}/{month}/power_901_daily_{ymd}_flashflux_lst.nc",
}

FETCH_SCHEMA = "day date, kind string, url string, status string, http_status int, bytes bigint, path string"


def manifest(spark: SparkSession, template: str | dict[str, str], start, end, kinds=schemas.KINDS) -> DataFrame:
    """(day, kind, url) for every day and kind.

    The template, one for all kinds or one for each, names ``{kind}``, ``{year}``, ``{month}`` and ``{ymd}``.
    """
    templates = template if isinstance(template, dict) else dict.fromkeys(kinds, template)
    days = day_range(spark, start, end)
    frame = days.select("day", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"))
    url = F.coalesce(*(F.when(F.col("kind") == k, templates[k]) for k in kinds))
    for key, value in (
        ("{kind}", F.col("kind")),
        ("{year}", F.date_format("day", "yyyy")),
        ("{month}", F.date_format("day", "MM")),
        ("{ymd}", F.date_format("day", "yyyyMMdd")),
    ):
        url = F.replace(url, F.lit(key), value)
    return frame.select("day", "kind", url.alias("url"))


def archive_manifest(spark: SparkSession, base_dir: str, start=None, end=None, root: str = "https://example.org/") -> DataFrame:
    """The archive's file (day, kind, url) for each day and kind, by default of all days that the grid tables span.

    Days count whether or not the tables hold them. There are no rows if ``start`` is after ``end`` or no day is known.
    """
    times = [read_grid(spark, base_dir, k).select("time") for k in schemas.KINDS]
    if start is None or end is None:
        first, last = times[0].unionByName(times[1]).agg(F.to_date(F.min("time")), F.to_date(F.max("time"))).first()
        if first is None:
            start, end = "1970-01-02", "1970-01-01"
        start, end = start if start is not None else first, end if end is not None else last
    return manifest(spark, {k: root + f for k, f in ARCHIVE_FILES.items()}, start, end)


def http_get(url: str, connect_timeout: float = CONNECT_TIMEOUT_S, read_timeout: float = READ_TIMEOUT_S) -> tuple[int, bytes]:
    """GET a URL with separate connect and read timeouts, following redirects; file URLs read the file."""
    for _ in range(MAX_REDIRECTS + 1):
        parts = urllib.parse.urlsplit(url)
        if parts.scheme == "file":
            path = urllib.parse.unquote(parts.path)
            if not os.path.isfile(path):
                return 404, b""
            with open(path, "rb") as f:
                return 200, f.read()
        conn_cls = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
        conn = conn_cls(parts.netloc, timeout=connect_timeout)
        try:
            conn.connect()
            conn.sock.settimeout(read_timeout)
            conn.request("GET", parts.path + (f"?{parts.query}" if parts.query else ""))
            resp = conn.getresponse()
            if resp.status in (301, 302, 303, 307, 308) and resp.getheader("Location"):
                url = urllib.parse.urljoin(url, resp.getheader("Location"))
                continue
            return resp.status, resp.read() if resp.status == 200 else b""
        finally:
            conn.close()
    return 310, b""


def _write(dest_uri: str, data: bytes) -> None:
    from pyarrow import fs

    if dest_uri.startswith("file:"):
        dest_uri = "/" + dest_uri[len("file:"):].lstrip("/")
    if dest_uri.startswith("/"):
        filesystem, path = fs.LocalFileSystem(), dest_uri
    else:
        filesystem, path = fs.FileSystem.from_uri(dest_uri)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(data)


def fetch_files(spark: SparkSession, files: DataFrame, dest_root: str,
                fetcher: Callable[[str], tuple[int, bytes]] | None = None, tasks: int | None = None) -> DataFrame:
    """Download every (day, kind, url) row into ``{dest_root}/{kind}/{yyyy}/{MM}/{file name}``.

    Returns one row per file: ``fetched`` with its size and path, or
    ``missing`` (the source answered anything but 200) or ``failed`` (no
    answer in time), with nothing written. The report is stored beside the
    files, so using it does not download anything again.
    """
    get = fetcher or http_get
    root = dest_root.rstrip("/")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for day, kind, url in zip(b["day"], b["kind"], b["url"]):
                name = urllib.parse.urlsplit(url).path.rsplit("/", 1)[-1]
                path = f"{root}/{kind}/{day:%Y}/{day:%m}/{name}"
                try:
                    status, data = get(url)
                except (OSError, http.client.HTTPException):
                    out.append((day, kind, url, "failed", None, 0, None))
                    continue
                if status != 200:
                    out.append((day, kind, url, "missing", status, 0, None))
                    continue
                _write(path, data)
                out.append((day, kind, url, "fetched", status, len(data), path))
            yield pd.DataFrame(out, columns=["day", "kind", "url", "status", "http_status", "bytes", "path"])

    n = tasks or spark.sparkContext.defaultParallelism
    report = f"{root}/_reports/{uuid.uuid4().hex}"
    files.repartition(n).mapInPandas(run, FETCH_SCHEMA).write.parquet(report)
    return spark.read.schema(FETCH_SCHEMA).parquet(report)


ARCHIVE_MANIFEST_SQL = """
WITH t AS (SELECT time::date AS day FROM geos_grid UNION ALL SELECT time::date FROM flux_grid),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS day FROM t)
SELECT day, kind, 'https://example.org/v9/daily/' || strftime(day, '%Y/%m/power_901_daily_%Y%m%d_') || file AS url
FROM days, (VALUES ('geos', 'geos5124_utc.nc'), ('flux', 'flashflux_lst.nc')) k(kind, file)
"""
