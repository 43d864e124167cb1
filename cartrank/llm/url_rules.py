"""URL allow and block rules, applied with a sort-merge range join using only DataFrame functions.

With its labels reversed, a host is a prefix of its subdomains, just as a rule's path is a prefix of its subpaths. Keys
with a given prefix form an interval, and these intervals nest. Rules and URLs are therefore sorted together and swept
once for hosts and once for paths. Neither side is broadcast, so there can be as many rules as URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    last,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    when,
)

from cartrank.llm.ranges import KeyRanges
from cartrank.sources.scratch import materialise

RULE_SCHEMA = "host string, path string, verdict string"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Sentinel bytes that never occur in UTF-8. They terminate a host, a URL's key and a rule's interval, respectively.
_HOST_END = b"\xfd"
_KEY_END = b"\xfe"
_INTERVAL_END = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` per row of ``pages``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path runs from there to
    ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``. A rule (a row of ``RULE_SCHEMA``) matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest match (host plus path) takes
    precedence, with ties broken by the longer host. With no match, ``rule`` is null and the verdict is ``default``.

    Duplicate rows and null ids are processed normally, and extra columns are ignored. A rule with conflicting verdicts
    blocks. A null rule path is treated as empty; rules with a null host or verdict are ignored.
    """
    rules = materialise(_normalise_rules(rules))
    url = make_valid_utf8(coalesce("url", lit("")))
    parsed = pages.select(
        "page_id",
        _lowercase_host(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    urls = materialise(parsed.withColumn("row_id", monotonically_increasing_id()))

    host_prefixes = rules.select(
        col("site").alias("prefix"), col("site").alias("entry")
    ).distinct()
    host_matches = _match_prefixes(urls, _reversed_host_key(col("host")), host_prefixes)
    url_sites = materialise(
        host_matches.select(*urls.columns, explode_outer("stack").alias("site"))
    )

    path_key = concat(
        coalesce("site", lit(b"")), lit(_HOST_END), col("path").cast("binary")
    )
    entry = struct(
        length("rule").alias("length"),
        length("site").alias("host_length"),
        "rule",
        "verdict",
    )
    path_matches = _match_prefixes(
        url_sites,
        path_key,
        rules.select(path_key.alias("prefix"), entry.alias("entry")),
    )
    best_matches = path_matches.groupBy(*urls.columns).agg(
        F.max(array_max("stack")).alias("best")
    )
    verdict = coalesce("best.verdict", lit(default))
    return best_matches.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _lowercase_host(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reversed_host_key(host: Column) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``, so every parent domain's key is a prefix of it."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).cast("binary")


def _normalise_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.dropna(subset=["host", "verdict"])
    grouped = valid_rules.groupBy(
        _lowercase_host(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    deduplicated = grouped.agg(F.max("verdict").alias("verdict"))
    return deduplicated.withColumns(
        {"site": _reversed_host_key(col("host")), "rule": concat("host", "path")}
    )


def _match_prefixes(df: DataFrame, key: Column, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column with the ``entry`` of every distinct ``prefix`` of the row's key, shortest first.

    The sort key includes the row id, so a hot key can span multiple range partitions. Each interval is replicated
    to every range it overlaps, so the ranges can be swept independently.
    """
    sort_key = concat(key, lit(_KEY_END), col("row_id").cast("string").cast("binary"))
    probes = df.select(
        struct("*").alias("row"), sort_key.alias("position"), lit(0).alias("step")
    )
    ranges = KeyRanges.of(
        probes.select("position").union(prefixes.select("prefix")), "position"
    )

    start = col("prefix")
    end = concat("prefix", lit(_INTERVAL_END))
    replicated = prefixes.withColumn(
        "range", explode(sequence(ranges.number(start), ranges.number(end)))
    )
    endpoints = [
        struct(bound.alias("position"), lit(step).alias("step"))
        for bound, step in ((start, 1), (end, -1))
    ]
    events = replicated.select("range", "entry", inline(array(*endpoints)))

    running_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    # Each slot of the stack holds the last entry that was pushed at its depth.
    slots = [
        last(
            when((col("step") == 1) & (col("depth") == slot), col("entry")),
            ignorenulls=True,
        ).over(running_window)
        for slot in range(1, max_depth + 1)
    ]
    merged = events.unionByName(
        probes.withColumn("range", ranges.number(col("position"))),
        allowMissingColumns=True,
    )
    with_stack = merged.withColumn("depth", depth).withColumn(
        "stack", F.slice(array(*slots), 1, col("depth"))
    )
    return with_stack.filter("step = 0").select("row.*", "stack")
