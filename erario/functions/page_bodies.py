"""Parse and classify landed responses using their ``http_status`` and ``body_text``."""

from http import HTTPStatus

from pyspark.sql import Column
from pyspark.sql import functions as F

# Response states. Pagination continues only after a GOOD page.
GOOD = "good"
COMPLETE = "complete"
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
BLANK_BODY = "blank_body"
MALFORMED = "malformed"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_page_records(record_type: str) -> Column:
    """Parse the body as an array of ``record_type``; null unless it is a JSON array of objects.

    On its own, ``from_json`` accepts a single object as an array and ignores trailing content
    after the first value. Wrapping the body as ``[<body>,null]`` makes it reject both.
    """
    wrapped_body = F.concat(F.lit("["), F.col("body_text"), F.lit(",null]"))
    parsed = F.from_json(
        wrapped_body, f"array<array<{record_type}>>", STRICT_JSON_OPTIONS
    )

    def unwrap_records(values: Column) -> Column:
        records = F.get(values, 0)
        return F.when((F.size(values) == 2) & F.forall(records, F.isnotnull), records)

    # Bind the result to a lambda variable so the JSON is parsed once despite multiple references.
    return F.get(F.transform(F.array(parsed), unwrap_records), 0)


def record_count() -> Column:
    """Count the body's records without decoding them; null unless it is a JSON array of objects."""
    return F.array_size(parse_page_records("struct<>"))


def transport_failure() -> Column:
    """Return the failure reason (no response, HTTP error or blank body); null if there is none."""
    has_text = F.coalesce(F.col("body_text").rlike(r"(?U)\S"), F.lit(False))
    return (
        F.when(F.col("http_status").isNull(), NO_RESPONSE)
        .when(F.col("http_status") >= int(HTTPStatus.BAD_REQUEST), HTTP_ERROR)
        .when(~has_text, BLANK_BODY)
    )


def page_state(n_records: Column) -> Column:
    """Classify a response given its ``record_count``; transport failures take precedence."""
    content_state = (
        F.when(n_records > 0, GOOD).when(n_records == 0, COMPLETE).otherwise(MALFORMED)
    )
    return F.coalesce(transport_failure(), content_state)
