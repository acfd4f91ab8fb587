"""Parse JSON response bodies and landed files into price records.

Each payload is one row, so it is parsed and validated with array functions, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    concat_ws,
    exists,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from wattlake.functions.json_arrays import (
    parse_json_array,
    json_array_size,
    json_number,
)
from wattlake.functions.names import bronze_day, bronze_name, bronze_zone, upper_case
from wattlake.functions.times import parse_instant
from wattlake.operators.cleaning import has_prices, is_valid
from wattlake.operators.ordering import keep_top_per_key
from wattlake.operators.skew import join_lookup
from wattlake.operators.stages import evaluated_once, repartition_if_small

HTTP_OK = 200
# Sentinel ``seq`` for a rejection that applies to the whole payload.
WHOLE_PAYLOAD_SEQ = -1

# Map the price service's JSON keys to column names.
NUMBER_KEYS = {"NOK_per_kWh": "nok_per_kwh", "EUR_per_kWh": "eur_per_kwh", "EXR": "exr"}
TIME_KEYS = {"time_start": "start_text", "time_end": "end_text"}
REQUIRED_KEYS = sorted([*NUMBER_KEYS, *TIME_KEYS])

# Variants distinguish a missing key (SQL null) from a JSON null (a value), and 1 from "1".
_ELEMENT_TYPE = f"struct<{', '.join(f'{key}: variant' for key in REQUIRED_KEYS)}>"


def _build_raw_record(element: Column, position: Column) -> Column:
    numeric_fields = [
        json_number(element[key]).alias(name) for key, name in NUMBER_KEYS.items()
    ]
    time_fields = [
        element[key].try_cast("string").alias(name) for key, name in TIME_KEYS.items()
    ]
    return struct(position.alias("seq"), *numeric_fields, *time_fields)


def _with_timestamps(record: Column) -> Column:
    with_start = record.withField("time_start", parse_instant(record["start_text"]))
    return with_start.withField("time_end", parse_instant(record["end_text"]))


def _has_invalid_timestamp(record: Column) -> Column:
    invalid_start = record["start_text"].isNotNull() & record["time_start"].isNull()
    return invalid_start | (
        record["end_text"].isNotNull() & record["time_end"].isNull()
    )


def _with_elements(payloads: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into ``elements``, which is null unless it is a JSON array of objects."""
    elements = col("elements")
    parsed = evaluated_once(payloads, elements=parse_json_array(text, _ELEMENT_TYPE))
    return parsed.withColumn("elements", when(forall(elements, isnotnull), elements))


def _validate_payloads(
    payloads: DataFrame, text: Column, initial_verdict: Column
) -> DataFrame:
    """Add the parsed ``records``, the ``missing_keys`` and the ``verdict`` of each payload."""
    missing_keys = [
        when(forall(col("elements")[key], isnull), lit(key)) for key in REQUIRED_KEYS
    ]
    parsed = evaluated_once(
        _with_elements(payloads, text),
        records=transform(transform("elements", _build_raw_record), _with_timestamps),
        missing_keys=concat_ws(",", *missing_keys),
    )
    verdict = (
        initial_verdict.when(col("records").isNull(), "bad_shape")
        .when(F.size("records") == 0, "empty")
        .when(col("missing_keys") != "", "missing_keys")
        .when(exists("records", _has_invalid_timestamp), "bad_time")
        .otherwise("ok")
    )
    # Drop the timestamp strings after validation, as they would double the size of every record.
    typed_records = transform(
        "records", lambda record: record.dropFields(*TIME_KEYS.values())
    )
    return parsed.withColumns({"verdict": verdict, "records": typed_records}).drop(
        "elements"
    )


def _parse_file_names(files: DataFrame) -> DataFrame:
    return repartition_if_small(files, "file_name").withColumns(
        {"zone": bronze_zone("file_name"), "delivery_date": bronze_day("file_name")}
    )


def has_failed() -> Column:
    """Return whether a fetch got no response or a non-200 status."""
    return ~col("http_status").eqNullSafe(HTTP_OK)


def validate_fetches(fetches: DataFrame) -> DataFrame:
    """Add each fetch's records and verdict: ``failed``, or its body's validation result."""
    body = when(~has_failed(), col("body"))
    validated = _validate_payloads(
        repartition_if_small(fetches, "fetch_id"), body, when(has_failed(), "failed")
    )
    lineage_cols = {"received_at": col("fetched_at"), "payload_id": col("fetch_id")}
    return validated.withColumns(lineage_cols).drop("body")


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's records and verdict: ``bad_name``, or its content's validation result."""
    has_invalid_name = col("delivery_date").isNull()
    content = when(~has_invalid_name, col("content"))
    validated = _validate_payloads(
        _parse_file_names(files), content, when(has_invalid_name, "bad_name")
    )
    return validated.withColumn("received_at", col("modified_at")).drop("content")


def extract_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the valid records of accepted payloads, with their payload's lineage columns."""
    lineage_cols = [
        name
        for name in ("received_at", "payload_id", "file_name")
        if name in validated.columns
    ]
    return (
        validated.where(col("verdict") == "ok")
        .select("zone", *lineage_cols, inline("records"))
        .where(is_valid())
    )


def output_record_count() -> Column:
    """Count a validated payload's output rows: one per distinct start time in its valid records."""
    valid_records = F.filter("records", lambda record: is_valid(record.getField))
    distinct_count = F.size(array_distinct(valid_records["time_start"]))
    return when(col("verdict") == "ok", distinct_count).otherwise(0).cast("long")


def is_rejected() -> Column:
    """Return whether a validated payload is rejected as a whole."""
    return ~col("verdict").isin("ok", "empty")


def list_rejections(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """List ``seq`` and ``reason`` for rejected payloads and for records dropped from the rest."""

    def build_rejection(seq: Column, reason: Column) -> Column:
        return struct(seq.alias("seq"), reason.alias("reason"))

    def check_record(record: Column) -> Column:
        is_unpriced = ~has_prices(record.getField)
        is_invalid = ~is_valid(record.getField)
        return build_rejection(
            record["seq"],
            when(is_unpriced, "no_price").when(is_invalid, "bad_interval"),
        )

    def check_duplicate(start: Column, index: Column) -> Column:
        is_duplicate = get("starts", index - 1)["time_start"] == start["time_start"]
        return build_rejection(start["seq"], when(is_duplicate, "duplicate"))

    valid_records = F.filter("records", lambda record: is_valid(record.getField))
    starts = transform(
        valid_records, lambda r: struct(*(r[n].alias(n) for n in ("time_start", "seq")))
    )
    with_sorted_starts = evaluated_once(
        validated.select(*passthrough_cols, "verdict", "records"),
        starts=sort_array(starts),
    )
    payload_rejection = array(build_rejection(lit(WHOLE_PAYLOAD_SEQ), col("verdict")))
    record_rejections = concat(
        transform("records", check_record), transform("starts", check_duplicate)
    )
    rejections = inline(
        when(is_rejected(), payload_rejection).otherwise(record_rejections)
    )
    return with_sorted_starts.select(*passthrough_cols, rejections).where(
        col("reason").isNotNull()
    )


def summarize_file_validation(validated_files: DataFrame) -> DataFrame:
    """Return the verdict, missing keys and record count for each landed file."""
    return validated_files.select(
        "file_name",
        "verdict",
        when(col("verdict") == "missing_keys", col("missing_keys")).alias(
            "missing_keys"
        ),
        array_size("records").cast("long").alias("records"),
    )


def extract_raw_file_records(files: DataFrame) -> DataFrame:
    """Extract uncleaned records, with string timestamps, from validly named, well-formed files."""
    validly_named_files = _parse_file_names(files).where(
        col("delivery_date").isNotNull()
    )
    records = inline(transform("elements", _build_raw_record))
    value_cols = [*NUMBER_KEYS.values(), *TIME_KEYS.values()]
    return (
        _with_elements(validly_named_files, col("content"))
        .select("file_name", "zone", "delivery_date", records)
        .select("file_name", "seq", "zone", "delivery_date", *value_cols)
    )


def filter_bronze_enabled_fetches(fetches: DataFrame, runs: DataFrame) -> DataFrame:
    """Exclude fetches from runs that disabled the bronze layer."""
    bronze_disabled_runs = runs.where(~col("save_bronze")).select("run_id")
    return join_lookup(
        fetches, bronze_disabled_runs, ["run_id"], "fetch_id", "left_anti"
    )


def with_array_size(fetches: DataFrame) -> DataFrame:
    """Add ``elements``: the array length of a successful fetch's body, if it is a JSON array."""
    size = json_array_size(when(~has_failed(), col("body")))
    return evaluated_once(repartition_if_small(fetches, "fetch_id"), elements=size)


def select_files_to_land(fetches: DataFrame) -> DataFrame:
    """Return the latest JSON array response per day and zone, unmodified, with its file name."""
    array_responses = with_array_size(fetches).where(col("elements").isNotNull())
    files = array_responses.select(
        bronze_name(col("delivery_date"), col("zone")).alias("file_name"),
        upper_case("zone").alias("zone"),
        "delivery_date",
        col("fetched_at").alias("modified_at"),
        "fetch_id",
        col("body").alias("content"),
    )
    return keep_top_per_key(files, ["file_name"], [col("modified_at"), col("fetch_id")])
