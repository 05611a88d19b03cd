"""Parse raw poll responses of the form ``{"time": ..., "states": [vector, ...]}``, tolerating malformed bodies."""

from __future__ import annotations

from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    col,
    expr,
    isnotnull,
    posexplode,
    posexplode_outer,
)

from trackwatch import schemas
from trackwatch.functions.evaluation import prevent_pushdown
from trackwatch.functions.json_values import (
    has_item,
    item_is_null,
    items,
    typed_item,
    typed_value,
)
from trackwatch.session import checkpoint
from trackwatch.sources.odd_json import normalize_response

# Fields used by ingestion. Type mismatches in other fields are harmless.
_VALIDATED_FIELDS = [*schemas.OBSERVATION.names, "on_ground"]
_MAX_BROADCAST_POLLS = 2_000_000

# Spark's parser ignores trailing content after a complete value. To detect it, wrap the body in an array
# followed by a sentinel holding the body's length, which is only reached if there is no trailing content.
_PARSE_JSON_TEMPLATE = """
    from_json(
        concat('[', {0}, ', {{"states": ', octet_length({0}), '}}]'),
        'array<struct<time: variant, states: variant>>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))
""".format
# A field that fails to parse is null, just like a missing field.
_IS_FULLY_PARSED = "get(_parsed, 0).states IS NOT NULL AND try_cast(get(_parsed, 1).states AS bigint) = octet_length(body)"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed columns ``good``, ``response_time`` and ``states``.

    ``good`` is true if the body is a JSON object. ``states`` holds its vectors as variants, or null if there is no
    such array. Only the few bodies from which Spark cannot parse that field fall back to a Python UDF.
    """

    def normalize_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [normalize_response(body) if body else None for body in bodies.to_pylist()],
            pa.string(),
        )

    normalized = arrow_udf(normalize_bodies, "string")(
        expr(f"if({_IS_FULLY_PARSED}, NULL, body)")
    )
    parsed = responses.withColumn(
        "_parsed", prevent_pushdown(expr(_PARSE_JSON_TEMPLATE("body")))
    ).withColumn("_plain", normalized)
    document = expr(
        f"get(if({_IS_FULLY_PARSED}, _parsed, {_PARSE_JSON_TEMPLATE('_plain')}), 0)"
    )
    output_cols = {
        "good": isnotnull("_document"),
        "response_time": typed_value("_document.time", schemas.TIMESTAMP),
        "states": items("_document.states"),
    }
    documents = parsed.withColumn("_document", prevent_pushdown(document))
    return documents.withColumns(output_cols).drop(
        "_parsed", "_plain", "_document", "body"
    )


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse polls with ``parse_responses``, also requiring HTTP status 200 for ``good`` to be true."""
    return parse_responses(
        polls.withColumn("body", expr("if(http_status = 200, body, NULL)"))
    )


def explode_vectors(polls: DataFrame, *, keep_empty_polls: bool = False) -> DataFrame:
    """Explode valid polls into one ``parse_state_vectors`` row per vector, without deduplicating polls."""
    valid_polls = (
        parse_polls(polls)
        .filter("good")
        .select("poll_id", "feed_id", "poll_time", "states")
    )
    return parse_state_vectors(valid_polls, keep_empty=keep_empty_polls)


def parse_state_vectors(responses: DataFrame, *, keep_empty: bool) -> DataFrame:
    """Explode ``states`` into one typed row per vector, keeping the other response columns.

    ``pos`` is the vector's index and ``slot_count`` its length. Missing or wrongly typed fields
    become null, and ``well_formed`` is true if no field used by ingestion is missing or wrongly typed.
    With ``keep_empty``, a response without vectors produces one row with a null ``pos``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    exploded = responses.select("*", explode("states").alias("pos", "_slots")).drop(
        "states"
    )
    fields = schemas.VECTOR_FIELDS
    vectors = exploded.select(
        "*",
        array_size(items("_slots")).alias("slot_count"),
        *(
            typed_item("_slots", index, field.dataType).alias(field.name)
            for index, field in enumerate(fields)
        ),
    )
    type_checks = (
        isnotnull(name) | item_is_null("_slots", fields.names.index(name))
        for name in _VALIDATED_FIELDS
    )
    has_all_fields = has_item("_slots", len(fields) - 1)
    return vectors.withColumn(
        "well_formed", reduce(and_, type_checks, has_all_fields)
    ).drop("_slots")


def read_snapshots(polls: DataFrame) -> DataFrame:
    """Deduplicate polls and return one typed row per poll and state vector, without filtering vectors.

    Duplicates are detected by ``poll_id`` alone to avoid shuffling the bodies of all other polls.
    """
    successful_polls = polls.filter(col("http_status") == 200)
    duplicate_ids = checkpoint(
        successful_polls.groupBy("poll_id")
        .count()
        .filter("count > 1")
        .select("poll_id")
    )
    if duplicate_ids.count() <= _MAX_BROADCAST_POLLS:
        duplicate_ids = broadcast(duplicate_ids)
    unique, duplicates = (
        successful_polls.join(duplicate_ids, "poll_id", how)
        for how in ("left_anti", "left_semi")
    )
    output_cols = [
        "poll_id",
        "pos",
        "poll_time",
        "slot_count",
        *schemas.VECTOR_FIELDS.names,
    ]
    return explode_vectors(unique.union(duplicates.distinct())).select(*output_cols)
