"""Decide which page addresses to crawl: listed rules first, then a model of host and path.

The model is a logistic regression on hashed character n-grams, trained from
a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.llm.grams import hashed_grams
from heliogrid.llm.texts import score_texts, utf8
from heliogrid.sources.tables import read_table

# (host, path prefix, verdict); a rule also fits the subdomains of its host.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# A small table for a start: made-up sites of common kinds. Pass your own table to train on others.
WANTED_SITES = """
cityherald riverside-news stateuniversity library python-guide gardening recipes museum weather hospital history cycling
birds science maps travelnotes parliament journal archive theatre astronomy railways tennis music school bakery cinema
hiking chess farmers-market open-data kids-books home-repair orchestra dictionary aquarium fire-department post-office
furniture carpentry mathematics biology architecture marathon swimming festival photography knitting coffee-roasters
airport bridge-builders castle choir climate college community country-living dance design drawing economy electrician
engineering family film fishing flowers forest garden-club geography grammar guitar harvest health horses insurance
island jazz kitchen lake-district language law-review lighthouse literature market-hall medicine monument mountain
nature-reserve newspaper ocean opera painters parks philosophy piano planets plumbing poetry pottery printing
public-transport radio research restaurant robotics rowing sailing sculpture skiing software statistics stories
teachers telescope timetable tourism town-council translation travel vegetables veterinary volunteers walking wildlife
wine-makers workshop world-atlas zoo zeitung stadtwerke rathaus wanderwege bibliotheque mairie jardin cuisine biblioteca
museo cocina ayuntamiento
""".split()
UNWANTED_SITES = """
casino-royal slots poker-win online-betting sportsbook-bonus jackpot discount-pharmacy buy-viagra diet-pill-store
no-prescription-meds porn-videos xxx-tube adultcams hot-escorts payday-loans fast-cash replica-watches fake-rolex
free-iphone-prize crypto-doubler banner-ads click-tracker popunder adserver backlinks-seo buy-followers spam-mailer
keygen-crack warez-downloads phishing-login casino poker betting viagra porn sex-chat gambling lottery-winner cialis
cheap-loans miracle-cure win-prizes ad-network malware torrent-cracks
""".split()
# Every site is listed with each of these ends, so that they say nothing.
HOST_ENDS = (".example.com", ".example.net", ".example.org")
HOST_BEGINS = ("", "www.", "blog.", "m.")
PATHS = "/ /about /news/2021/05/council-meeting /articles/1042 /en/contact /de/termine.html /fr/histoire /es/recetas".split()
UNWANTED_PATHS = "/casino-bonus /buy-viagra-online /porn/videos /payday-loans/apply /click-tracker/ad".split()

GRAM_SIZES = (3, 4, 5)
GRAM_BITS = 16
# Constant of the regression: an address without known n-grams is more likely wanted.
CONSTANT = -1.0


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty if there is no ``://``."""
    begin = F.locate("://", url)
    rest = F.when(begin > 0, url.substr(begin + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), capitals, capitals.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """Struct of the text and the verdict of the longest rule that fits, else null.

    Of two rules of equal length that fit, the one listed first wins.
    """
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(*(
        F.when(
            ((host == r_host) | host.endswith("." + r_host)) & path.startswith(r_path),
            F.struct(F.lit(r_host + r_path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for r_host, r_path, verdict in ordered
    ), F.lit(None))


def labelled_addresses() -> list[tuple[str, str, int]]:
    """The built-in training table: host, path, and 1 for addresses to leave out."""

    def host(site: str, k: int) -> str:
        return HOST_BEGINS[k % len(HOST_BEGINS)] + site + HOST_ENDS[k % len(HOST_ENDS)]

    rows = [(host(site, k + j), PATHS[(k + 3 * j) % len(PATHS)], label)
            for sites, label in ((WANTED_SITES, 0), (UNWANTED_SITES, 1))
            for k, site in enumerate(sites) for j in range(len(HOST_ENDS))]
    return rows + [(host(site, k), UNWANTED_PATHS[k % len(UNWANTED_PATHS)], 1) for k, site in enumerate(WANTED_SITES)]


def address_features(address: bytes) -> np.ndarray:
    """Distinct hashed n-grams of an address (host, a space, path)."""
    return np.unique(np.concatenate([g for size in GRAM_SIZES for g in hashed_grams(address, size, GRAM_BITS)]
                                    or [np.zeros(0, np.int64)]))


def fit_addresses(rows: list[tuple[str, str, int]], rounds: int = 1000, rate: float = 0.5,
                  decay: float = 1e-4) -> np.ndarray:
    """Weights of the n-grams, by full gradient steps."""
    features = [address_features(f"{host} {path}".encode()) for host, path, _ in rows]
    labels = np.array([label for *_, label in rows], float)
    lengths = np.array([len(f) for f in features])
    grams, owner = np.concatenate(features), np.repeat(np.arange(len(rows)), lengths)
    scale = 1 / np.sqrt(lengths)
    weights = np.zeros(1 << GRAM_BITS)
    for _ in range(rounds):
        sums = np.bincount(owner, weights[grams], len(rows)) * scale + CONSTANT
        wrong = (1 / (1 + np.exp(-sums)) - labels) / len(rows)
        step = np.bincount(grams, (wrong * scale)[owner], len(weights)) + decay * weights
        weights -= rate * len(rows) ** 0.5 * step
    return weights


def unwanted_probability(address: bytes, weights: np.ndarray) -> float:
    grams = address_features(address)
    return float(1 / (1 + np.exp(-(weights[grams].sum() / max(1, len(grams)) ** 0.5 + CONSTANT))))


def judge_addresses(pages: DataFrame, weights: np.ndarray, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Host, path, rule, verdict and the model's probability for every page address.

    The longest fitting rule decides; without one, addresses with a
    probability of one half or more are blocked. A null address, or one
    without ``://``, has an empty host and path, which the model judges.
    """
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("text", F.concat_ws(" ", "host", "path"))
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def start() -> Callable[[pa.Array], list]:
        return lambda column: [[unwanted_probability(a, shared.value) for a in utf8(column)]]

    scored = score_texts(parts, "unwanted double", start, keep=("page_id", "host", "path"))
    fitting = longest_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("fitting", fitting).select(
        "page_id", "host", "path", F.col("fitting.rule").alias("rule"),
        F.coalesce(F.col("fitting.verdict"), by_model).alias("verdict"), "unwanted",
    )


def page_verdicts(spark: SparkSession, base_dir: str, labelled: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """Which of the crawled page addresses to allow, by a model of the ``labelled`` ones (host, path, 1 to leave out)."""
    return judge_addresses(read_table(spark, base_dir, "pages"), fit_addresses(labelled or labelled_addresses()))
