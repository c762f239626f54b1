"""Topic-level analytics and validation over raw messages and parsed reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightfold.config import REPORT_FIELDS
from flightfold.functions.callsign import airline_code, airline_name, is_known_code
from flightfold.functions.reports import NUMERIC_FIELDS, is_json_number, json_values, message_text, one_object
from flightfold.functions.times import hour_start


def airline_labels(reports: DataFrame, airlines: dict | None = None) -> DataFrame:
    """Every distinct callsign (null included) with its airline label."""
    return reports.select("callsign").distinct().select(
        "callsign", airline_name("callsign", airlines).alias("airline"))


def unknown_airline_codes(reports: DataFrame, airlines: dict | None = None) -> DataFrame:
    """Callsign codes missing from the dictionary, with usage counts and an example."""
    rows = reports.where(F.col("callsign").isNotNull() & (F.col("callsign") != "")).select(
        "callsign", airline_code("callsign").alias("code"))
    return (rows.where(~is_known_code("code", airlines))
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.count_distinct("callsign").alias("n_callsigns"),
                 F.min("callsign").alias("example")))


def reports_by_country(fenced: DataFrame) -> DataFrame:
    return fenced.groupBy("country").agg(F.count(F.lit(1)).alias("n_reports"),
                                         F.count_distinct("icao24").alias("n_aircraft"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Payloads published more than once under the same key (producer retries)."""
    return (messages.groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_arrival"))
            .where(F.col("copies") > 1))


def source_offset_ranges(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))


def heavy_hitters(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of a day's messages, with their counts.

    Counts are exact: a partial aggregate per (day, key) shrinks the data to one
    row per key and task before the shuffle. The per-day totals table has one
    row per day, so broadcasting it is bounded by the time span.
    """
    dated = messages.select(F.to_date("timestamp").alias("day"), message_text("key").alias("key"))
    totals = dated.groupBy("day").agg(F.count(F.lit(1)).alias("_total"))
    counts = dated.where(F.col("key").isNotNull()).groupBy("day", "key").agg(
        F.count(F.lit(1)).alias("_n"))
    # Compare in integer basis points, so a key at exactly the share is kept.
    bp = int(round(share * 10000))
    return (counts.join(F.broadcast(totals), "day")
            .where(F.col("_n") * F.lit(10000) >= F.col("_total") * F.lit(bp))
            .select("day", "key", F.col("_n").cast("double").alias("n_est")))


def conflicting_positions(reports: DataFrame) -> DataFrame:
    """Aircraft ids reported at two or more places at the same instant."""
    rows = reports.where(
        F.col("icao24").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~F.isnan("latitude") & ~F.isnan("longitude"))
    # Two plain aggregates instead of a distinct count: per position, then per instant.
    per_position = rows.groupBy("icao24", "timestamp", "latitude", "longitude") \
        .agg(F.count(F.lit(1)).alias("_n"))
    return (per_position.groupBy("icao24", "timestamp")
            .agg(F.sum("_n").alias("n_reports"), F.count(F.lit(1)).alias("n_positions"))
            .where(F.col("n_positions") > 1))


def ingest_delay_by_hour(reports: DataFrame) -> DataFrame:
    """Broker arrival minus report time (seconds, microsecond fraction) per arrival hour."""
    micros = F.try_subtract(F.unix_micros("arrival"),
                            F.try_multiply(F.col("timestamp"), F.lit(1_000_000)))
    rows = reports.where(F.col("timestamp").isNotNull()).select(
        hour_start("arrival").alias("hour"), (micros / F.lit(1e6)).alias("delay"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.avg("delay").alias("avg_delay_s"),
        F.max("delay").alias("max_delay_s"))


# ---------------------------------------------------------------- validation

def _field_checks(f: Column, name: str) -> tuple[Column, Column, Column]:
    """(missing, json_null, wrong_type) for one VARIANT field of a JSON object."""
    missing = f.isNull()
    json_null = F.coalesce(F.is_variant_null(f), F.lit(False))
    kind = F.schema_of_variant(f)
    if name == "timestamp":
        ok = kind == "BIGINT"
    elif name == "icao24":
        ok = (kind == "STRING") | is_json_number(kind)
    elif name in NUMERIC_FIELDS:
        ok = is_json_number(kind)
    else:
        ok = kind == "STRING"
    wrong = ~missing & ~json_null & ~F.coalesce(ok, F.lit(False))
    return missing, json_null, wrong


def classify_messages(messages: DataFrame) -> DataFrame:
    """Per message: identity, whether its value is one JSON object, and per-field checks."""
    parsed = messages.select(
        "topic", "partition", "offset",
        F.col("value").isNull().alias("null_value"),
        json_values(message_text("value")).alias("_values"),
    ).select("topic", "partition", "offset", "null_value", one_object("_values").alias("_f"))
    is_object = F.col("_f").isNotNull()
    cols = []
    for name in REPORT_FIELDS:
        missing, json_null, wrong = _field_checks(F.col("_f")[name], name)
        cols += [missing.alias(f"{name}__missing"), json_null.alias(f"{name}__null"),
                 wrong.alias(f"{name}__wrong")]
    # One generated row per message keeps filters on these checks above the single
    # parse (see parse_reports).
    checks = F.struct(F.col("null_value"), is_object.alias("is_object"), *cols)
    return parsed.select("topic", "partition", "offset", F.inline(F.array(checks)))


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose value cannot yield a well-typed report, with the first failing reason."""
    c = classify_messages(messages)
    any_wrong = None
    for name in REPORT_FIELDS:
        w = F.col(f"{name}__wrong")
        any_wrong = w if any_wrong is None else any_wrong | w
    reason = (F.when(F.col("null_value"), F.lit("null_value"))
              .when(~F.col("is_object"), F.lit("not_json_object"))
              .when(F.col("icao24__missing") | F.col("icao24__null"), F.lit("missing_icao24"))
              .when(any_wrong, F.lit("wrong_type")))
    return c.select("topic", "partition", "offset", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def parse_error_counts(messages: DataFrame) -> DataFrame:
    """Per report field: objects missing it, holding JSON null, or holding another type.

    One pass: 24 conditional counts in a single global aggregate, then unpivoted.
    """
    c = classify_messages(messages).where(~F.col("null_value") & F.col("is_object"))
    aggs = []
    for name in REPORT_FIELDS:
        for kind in ("missing", "null", "wrong"):
            aggs.append(F.count_if(F.col(f"{name}__{kind}")).alias(f"{name}__{kind}"))
    totals = c.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("field"),
                 F.col(f"{name}__missing").alias("n_missing"),
                 F.col(f"{name}__null").alias("n_null"),
                 F.col(f"{name}__wrong").alias("n_wrong_type"))
        for name in REPORT_FIELDS])
    return totals.select(F.inline(rows))
