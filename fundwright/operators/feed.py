"""Validate and flatten landed JSON responses from the price service, and merge their prices."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fundwright.functions.parsing import DAY_FIRST, parse_date, parse_number, words
from fundwright.functions.sql import exprs, text
from fundwright.operators.frames import with_columns_evaluated_once
from fundwright.operators.screening import ValidationRule, TableValidator

_META_FIELD = "meta STRUCT<scheme_code: STRING, scheme_name: STRING>"
_RECORD_TYPE = "STRUCT<date: STRING, nav: STRING>"
PAYLOAD_SCHEMA = f"{_META_FIELD}, data ARRAY<{_RECORD_TYPE}>"

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
# Spark's JSON parsers ignore content after the first value; wrapping it in an array forces them to parse it all.
_IS_ONE_OBJECT = (
    r"payload RLIKE r'^\s*[{]' AND json_array_length(concat('[', payload, ', 0]')) = 2"
)
# Spark normalises an unquoted number when reading it as a string (10.50000 becomes 10.5), so quote it first.
_UNQUOTED_NUMBER_PATTERN = r'("(?:nav|date)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
_UNQUOTED_NUMBER_PRECHECK = r':(?=\s*+[-0-9])(?<=nav":|date":|\s:)'
_QUOTE_NUMBERS_SQL = f"""IF(payload RLIKE {text(_UNQUOTED_NUMBER_PRECHECK)},
                   regexp_replace(payload, {text(_UNQUOTED_NUMBER_PATTERN)}, '$1"$2"'), payload)"""
# The key is random so that a payload cannot spoof the envelope.
_ENVELOPE_KEY = f"e{uuid.uuid4().hex}"


def _from_json_sql(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, '{schema}', map({_STRICT_JSON_OPTIONS}))"


def _read_if_sound() -> str:
    """Build SQL that parses the payload once, returning null unless it is a single object matching the schema.

    The payload is wrapped in an array, followed by a sentinel. Reaching the sentinel rules out trailing content.
    """
    enveloped = f"""concat('{{"{_ENVELOPE_KEY}":[', {_QUOTE_NUMBERS_SQL}, ',{{"{_ENVELOPE_KEY}":true}}]}}')"""
    schema = f"{_ENVELOPE_KEY} ARRAY<STRUCT<{PAYLOAD_SCHEMA}, {_ENVELOPE_KEY} BOOLEAN>>, fault STRING"
    parsed = f"from_json({enveloped}, '{schema}', map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'fault'))"
    is_valid = f"read.fault IS NULL AND size(read.{_ENVELOPE_KEY}) = 2 AND get(read.{_ENVELOPE_KEY}, 1).{_ENVELOPE_KEY}"
    payload = f"get(read.{_ENVELOPE_KEY}, 0)"
    body = f"IF({is_valid} AND {payload} IS NOT NULL, struct({payload}.meta AS meta, {payload}.data AS data), NULL)"
    return f"transform(array({parsed}), read -> {body})[0]"


def parse_responses(feed: DataFrame) -> DataFrame:
    """Parse each landed response, adding its `status` and, if that is 'ok', its `scheme_name` and `records`.

    The transformation is stateless, so it supports batch and streaming input. Duplicate responses are kept.
    A well-formed payload is parsed once. Only malformed payloads are parsed again, to classify the error.
    """
    # One non-object element makes the whole typed array null, so fall back to parsing each element separately.
    # An object and a JSON-encoded string look the same as STRING; parsing as VARIANT distinguishes them.
    elements = f"{_from_json_sql(_QUOTE_NUMBERS_SQL, 'data ARRAY<STRING>')}.data"
    variants = (
        f"coalesce({_from_json_sql('payload', 'data ARRAY<VARIANT>')}.data, array())"
    )
    record = f"IF(schema_of_variant(typed) = 'STRING', NULL, {_from_json_sql('element', _RECORD_TYPE)})"
    records = f"coalesce(body.data, zip_with({elements}, {variants}, (element, typed) -> {record}))"
    returned_code = "IF(meta.scheme_code RLIKE r'^-?[0-9]+\\z', try_cast(meta.scheme_code AS BIGINT), NULL)"
    status = f"""CASE
        WHEN body IS NULL THEN 'not_object'
        WHEN meta IS NULL OR records IS NULL THEN IF(try_parse_json(payload) IS NULL, 'not_object', 'bad_shape')
        WHEN size(records) = 0 THEN 'no_records'
        WHEN NOT exists(records, r -> r.date IS NOT NULL) OR NOT exists(records, r -> r.nav IS NOT NULL)
            THEN 'missing_fields'
        WHEN NOT {returned_code} <=> requested_code THEN 'code_mismatch'
        ELSE 'ok' END"""
    permissive_parse = f"IF({_IS_ONE_OBJECT}, {_from_json_sql(_QUOTE_NUMBERS_SQL, PAYLOAD_SCHEMA)}, NULL)"
    parsed_df = with_columns_evaluated_once(
        feed, {"body": f"coalesce({_read_if_sound()}, {permissive_parse})"}
    )
    extracted_df = parsed_df.selectExpr(
        "*", "body.meta AS meta", f"IF(body IS NULL, NULL, {records}) AS records"
    )
    return with_columns_evaluated_once(extracted_df, {"status": status}).selectExpr(
        *feed.columns,
        "status",
        "IF(status = 'ok', coalesce(meta.scheme_name, ''), NULL) AS scheme_name",
        "IF(status = 'ok', records, NULL) AS records",
    )


def feed_audit(responses: DataFrame) -> DataFrame:
    """Return one audit row per fetch. `name_warning` flags a requested word missing from the returned name."""
    return responses.selectExpr(
        "fetch_id",
        "requested_code",
        "status",
        "array_size(records) AS record_count",
        "scheme_name",
        f"array_size(array_except({words('requested_name')}, {words('scheme_name')})) > 0 AS name_warning",
    ).distinct()


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct raw responses whose status is not 'ok', with their `reject_reason`."""
    rejected = responses.filter("status <> 'ok'").drop("scheme_name", "records")
    return rejected.withColumnRenamed("status", "reject_reason").distinct()


def latest_extracts(responses: DataFrame) -> DataFrame:
    """Explode each scheme's latest valid response into numbered records, leaving the values unparsed."""
    return (
        responses.filter("status = 'ok'")
        .groupBy(*exprs("requested_code AS scheme_code"))
        .agg(
            *exprs(
                "max_by(struct(requested_name, scheme_name, records), struct(fetched_at, fetch_id)) AS latest"
            )
        )
        .selectExpr(
            "scheme_code",
            "latest.requested_name",
            "latest.scheme_name",
            "posexplode(latest.records)",
        )
        .selectExpr(
            "scheme_code",
            "pos + 1 AS record_no",
            "requested_name AS requested_scheme_name",
            "scheme_name",
            "col.date AS nav_date",
            "col.nav AS nav",
        )
    )


def validate_records(responses: DataFrame) -> TableValidator:
    """Validate the records of all 'ok' responses. A valid record has a day-first date and a positive price."""
    records = (
        responses.filter("status = 'ok'")
        .selectExpr(
            "requested_code AS amfi_code",
            "fetched_at",
            "fetch_id",
            "posexplode(records)",
        )
        .selectExpr(
            "amfi_code",
            "fetched_at",
            "fetch_id",
            "pos + 1 AS record_no",
            "col.date nav_date",
            "col.nav nav",
        )
    )
    rules = [
        ValidationRule("nav_date", "bad_date", "_nav_date IS NULL"),
        ValidationRule("nav", "bad_number", "_nav IS NULL"),
        ValidationRule("nav", "not_positive", "(_nav <= 0) IS TRUE"),
    ]
    parsers = {
        "nav_date": parse_date("nav_date", [DAY_FIRST]),
        "nav": parse_number("nav"),
    }
    return TableValidator("nav_feed", records, parsers, rules)


def newest_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate prices by scheme and date, keeping the last record of the latest fetch.

    History rows have no fetch metadata, so any fetched price takes precedence. Ties between history
    rows are broken by `record_no`, which `history_changes` increments.
    """
    return (
        prices.groupBy("amfi_code", "nav_date")
        .agg(*exprs("max(struct(fetched_at, fetch_id, record_no, nav)) AS newest"))
        .select("amfi_code", "nav_date", "newest.*")
    )


def history_changes(history: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Return the change rows that sync `stored_prices` with `history`, skipping prices that came from a fetch.

    A price deleted from the history produces a tombstone row with a null `nav`.
    """
    return (
        history.select("amfi_code", "nav_date", "nav")
        .join(
            stored_prices.withColumnRenamed("nav", "old"),
            ["amfi_code", "nav_date"],
            "full",
        )
        .filter("fetch_id IS NULL AND NOT nav <=> old")
        .selectExpr(
            "amfi_code",
            "nav_date",
            "fetched_at",
            "fetch_id",
            "coalesce(record_no, 0) + 1 AS record_no",
            "nav",
        )
    )


def merge_report(stored_prices: DataFrame, feed_prices: DataFrame) -> DataFrame:
    """Return the result of upserting `feed_prices` into `stored_prices`, with each row's `merge_action`.

    A stored price from a later fetch than the incoming one is not overwritten.
    """
    target_df = stored_prices.selectExpr(
        "amfi_code", "nav_date", "nav AS old", "struct(fetched_at, fetch_id) AS origin"
    )
    should_upsert = (
        "nav IS NOT NULL AND (old IS NULL OR struct(fetched_at, fetch_id) >= origin)"
    )
    return target_df.join(feed_prices, ["amfi_code", "nav_date"], "full").selectExpr(
        "amfi_code",
        "nav_date",
        f"IF({should_upsert}, nav, old) AS nav",
        f"""CASE WHEN NOT ({should_upsert}) THEN 'kept' WHEN old IS NULL THEN 'inserted'
                 WHEN nav = old THEN 'confirmed' ELSE 'updated' END AS merge_action""",
        f"IF({should_upsert}, fetch_id, NULL) AS fetch_id",
    )


def response_quotes(responses: DataFrame) -> DataFrame:
    """Reduce each response to its latest valid price, if any, in the schema that `merge_quotes` expects."""
    date_expr = parse_date("r.date", [DAY_FIRST])
    nav_expr = parse_number("r.nav")
    prices = f"transform(records, (r, i) -> struct({date_expr} AS nav_date, i AS position, {nav_expr} AS nav))"
    latest_price = f"array_max(filter({prices}, price -> price.nav_date IS NOT NULL AND price.nav > 0))"
    return with_columns_evaluated_once(responses, {"quote": latest_price}).selectExpr(
        "requested_code AS amfi_code",
        "1L AS responses",
        "bigint(status <> 'ok') AS rejected_responses",
        "quote.nav_date",
        "fetched_at",
        "fetch_id",
        "quote.nav",
    )


def merge_quotes(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes to one row per scheme, with its response counts and the price with the latest date."""
    return (
        quotes.groupBy("amfi_code")
        .agg(
            *exprs(
                "sum(responses) AS responses",
                "sum(rejected_responses) AS rejected_responses",
                "max(struct(nav_date, fetched_at, fetch_id, nav)) FILTER (WHERE nav_date IS NOT NULL) AS newest",
            )
        )
        .selectExpr("* EXCEPT (newest)", "newest.*")
    )
