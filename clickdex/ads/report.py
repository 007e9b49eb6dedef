"""End-to-end click rate job that reads raw log files and writes a sorted text report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.ads.attribution import (
    attribute_clicks,
    load_attribution,
    save_attribution,
)
from clickdex.ads.rates import click_totals, rate_column
from clickdex.ads.records import RATE_FIELDS, parse_lines
from clickdex.sources import textfiles
from clickdex.sources.store import TableStore


def rate_report(attributed: DataFrame) -> DataFrame:
    """Build rows of ``pair_label`` and ``rate_text``, such as ``[news.example, ad7]`` and ``0.75`` or ``5.0E-4``.

    Nulls are rendered as ``null``. Pairs with the same label are aggregated, so each label has one line.
    """
    referrer, ad_id = (
        F.coalesce(name, F.lit("null")) for name in ("referrer", "ad_id")
    )
    label = F.concat(F.lit("["), referrer, F.lit(", "), ad_id, F.lit("]"))
    totals = click_totals(attributed, label.alias("pair_label"))
    return totals.select("pair_label", format_rate(rate_column()).alias("rate_text"))


def format_rate(rate: Column) -> Column:
    """Format a rate as a string.

    Works around Java 17 printing some small powers of two, such as 2**-24, with 17 digits when 16 round-trip.
    """
    text = rate.cast("string")
    short_text = F.regexp_replace(F.format_string("%.15e", rate), "0*e-0?", "E-")
    return F.when(
        text.rlike(r"\.\d{16}E") & (short_text.cast("double") == rate), short_text
    ).otherwise(text)


def write_rate_report(
    spark: SparkSession,
    first_log: str,
    second_log: str,
    output: str,
    attribution_path: str | None = None,
    on_malformed: str = "keep",
) -> None:
    """Write the rate report for two logs, given in either order, to the new directory ``output``.

    The attribution table is saved at ``attribution_path``, by default next to the output. An interrupted
    job resumes from that table if it was committed and the logs are unchanged.
    """
    textfiles.require_path_absent(spark, output)
    attribution_path = attribution_path or f"{output.rstrip('/')}.attribution"
    label = (
        f"{on_malformed}-{textfiles.fingerprint_files(spark, first_log, second_log)}"
    )
    if TableStore(spark, attribution_path).labels()[-1:] != [label]:
        lines = textfiles.read_lines(spark, first_log, second_log).toDF("raw_line")
        save_attribution(
            attribute_clicks(parse_lines(lines, RATE_FIELDS, on_malformed)),
            attribution_path,
            label,
        )
    report = rate_report(load_attribution(spark, attribution_path))
    textfiles.write_report(
        report, "pair_label", "rate_text", output, line_feeds_in_key=True
    )


def read_rate_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved rate report into a DataFrame."""
    return textfiles.read_report(
        spark, path, "pair_label", "rate_text", tabs_in_key=True
    )
