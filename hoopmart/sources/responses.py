"""Parse landed responses from the statistics API.

A payload is JSON with a list of ``resultSets``, the first of which holds the table as ``headers``
and a ``rowSet``. A response is *readable* if it is complete JSON and both fields are arrays. A
request can be fetched many times; only its latest readable response is *current*.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopmart import schemas
from hoopmart.functions.ids import normalize_game_id
from hoopmart.operators.grids import explode_grid_rows
from hoopmart.operators.sizing import has_large_input
from hoopmart.storage.scratch import stage
from hoopmart.storage.warehouse import Warehouse, quarantine_table_name

FETCH_ORDER = ["fetched_at", "response_id"]

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "misfit"}
_RESULT_SET = "struct<headers: array<string>, rowSet: array<string>>"

# JSON key for the envelope and its end marker. It never occurs in a payload.
_SENTINEL = "seal_5b0e7c1d9f2a4e63"

# From the end of the previous match, captures the JSON text up to the next numeric value that is
# not a plain integer, then that value.
_UP_TO_FRACTION = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE])|-(?![0-9]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)


@dataclass(frozen=True)
class Feed:
    """A response type, defined by its request keys and the schema of its result set."""

    name: str
    request_keys: tuple[str, ...]
    schema: StructType
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def landing_table(self) -> str:
        """Name of the landing table for this feed's responses."""
        return f"{self.name}_responses"

    @property
    def headers(self) -> dict[str, str]:
        """Mapping from each schema column to its expected source header."""
        return {
            name: self.renamed.get(name, name.upper()) for name in self.schema.names
        }

    def only(self, *columns: str) -> "Feed":
        """Return a copy of the feed pruned to ``columns``, so that other cells are not parsed."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))


GAME_LOG_FEED = Feed(
    "game_log", ("league", "season", "season_type"), schemas.TEAM_GAMES
)
BOX_SCORE_FEED = Feed(
    "box_score", ("game_id",), schemas.PLAYERS_FACT, schemas.BOX_SCORE_HEADERS
)
FEEDS = (GAME_LOG_FEED, BOX_SCORE_FEED)


def with_result_set(
    responses: DataFrame, payload: Column | str = "payload"
) -> DataFrame:
    """Add a ``readable`` flag, ``headers`` and ``row_texts`` (unparsed JSON) to each response.

    If any result set does not match the expected schema, the first is extracted and parsed on its
    own. Single-element generators stop Spark from inlining the parse expression into every filter
    and column that references it.
    """
    envelope = F.col(f"parsed.{_SENTINEL}")
    is_complete = (F.size(envelope) == 2) & F.get(envelope, 1)[_SENTINEL]
    fallback = F.from_json(_complete_json_or_null(payload), "resultSets array<string>")
    result_set = F.when(
        F.col("parsed.misfit").isNull(),
        F.when(is_complete, _first_result_set(F.get(envelope, 0))),
    ).otherwise(F.from_json(_first_result_set(fallback), _RESULT_SET))
    parsed = _parse_with_envelope(
        payload, f"struct<resultSets: array<{_RESULT_SET}>, {_SENTINEL}: boolean>"
    )
    return (
        responses.withColumn("parsed", F.explode(F.array(parsed)))
        .select(
            *responses.columns,
            F.inline(F.array(result_set)).alias("headers", "row_texts"),
        )
        .withColumn(
            "readable", F.col("headers").isNotNull() & F.col("row_texts").isNotNull()
        )
    )


def parse(responses: DataFrame) -> DataFrame:
    """Apply ``with_result_set``, preserving the original text of every cell.

    Spark's JSON reader would turn ``1.50`` into ``1.5``, so such numbers are quoted first. The raw
    ``payload`` is retained only for unreadable responses.
    """
    parsed = with_result_set(
        responses, F.regexp_replace("payload", _UP_TO_FRACTION, '$1"$2"')
    )
    return parsed.withColumn("payload", F.when(~F.col("readable"), F.col("payload")))


def filter_unreadable(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the unreadable responses with their landing columns and a rejection ``reason``."""
    reason = (
        F.when(F.coalesce(F.trim("payload"), F.lit("")) == "", "empty_payload")
        .when(~_is_complete_json(_envelope_values("payload")), "broken_json")
        .otherwise("no_result_set")
    )
    landing_columns = schemas.INPUT_TABLES[feed.landing_table].names
    return parsed.filter(~F.col("readable")).select(
        *landing_columns, reason.alias("reason")
    )


def latest_fetches(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each request's ``keys`` and the ``response_id`` of its latest fetch."""
    latest_id = F.max(F.struct(*FETCH_ORDER))["response_id"]
    return responses.groupBy(*keys).agg(latest_id.alias("response_id"))


def filter_by_response_id(responses: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the responses whose ``response_id`` is in ``selected_ids``.

    Select the ids using only the narrow columns, then apply this semi join. The wide columns are
    then shuffled by unique id, which avoids skew from frequently fetched requests.
    """
    return responses.join(
        selected_ids.select("response_id"), "response_id", "left_semi"
    )


def latest_readable(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest readable response per request. Stage ``parsed``, as it is read twice."""
    readable = parsed.filter("readable")
    ids = latest_fetches(readable, keys).select("response_id")
    # Staging gives Spark an accurate size for the ids, so it can avoid shuffling the responses.
    return filter_by_response_id(
        readable, stage(ids) if has_large_input(parsed) else ids
    )


def parse_and_quarantine(
    responses: DataFrame, feed: Feed, warehouse: Warehouse
) -> DataFrame:
    """Parse each payload once, without a shuffle, and quarantine the unreadable responses."""
    parsed = stage(parse(responses))
    warehouse.replace(
        quarantine_table_name(feed.landing_table), filter_unreadable(parsed, feed)
    )
    return parsed


def get_current_responses(
    responses: DataFrame, feed: Feed, warehouse: Warehouse
) -> DataFrame:
    """Parse the responses, quarantine the unreadable ones and return the current ones."""
    return latest_readable(
        parse_and_quarantine(responses, feed, warehouse), feed.request_keys
    )


def decode(parsed: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Explode readable responses into typed rows, preceded by the response columns in ``keep``.

    Cells are matched by header, regardless of order. Missing cells, NaNs and values that are
    invalid for the column type become null. ``game_id`` is normalized to its storage format.
    """
    return decode_numbered(parsed, feed, keep).dropna(subset=["row_no"]).drop("row_no")


def decode_numbered(parsed: DataFrame, feed: Feed, keep: Sequence[str]) -> DataFrame:
    """Decode responses as in ``decode``, adding a 1-based ``row_no``.

    A response with no rows produces a single row with a null ``row_no``.
    """
    rows = F.transform("row_texts", lambda text: F.from_json(text, "array<string>"))
    grids = parsed.filter("readable").withColumn("rows", rows)
    typed_rows = explode_grid_rows(
        grids, feed.schema, feed.headers, keep, keep_empty=True
    )
    if "game_id" not in feed.schema.names:
        return typed_rows
    return typed_rows.withColumn("game_id", normalize_game_id(F.col("game_id")))


def is_first_row() -> Column:
    """Return a predicate that matches exactly one row per response in ``decode_numbered``."""
    return F.coalesce("row_no", F.lit(1)) == 1


def _parse_with_envelope(payload: Column | str, value_type: str) -> Column:
    """Parse the payload as the first element of an array, setting ``misfit`` on a type mismatch.

    The JSON reader ignores trailing text after the first value. To detect it, an end marker is
    appended, which is the second of two elements only if the payload is exactly one JSON value.
    """
    text = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), payload, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return F.from_json(
        text, f"{_SENTINEL} array<{value_type}>, misfit string", _JSON_OPTIONS
    )


def _envelope_values(payload: Column | str) -> Column:
    return _parse_with_envelope(payload, "string")[_SENTINEL]


def _is_complete_json(values: Column) -> Column:
    return ((F.size(values) == 2) & F.get(values, 1).contains(_SENTINEL)).eqNullSafe(
        True
    )


def _complete_json_or_null(payload: Column | str) -> Column:
    """Return the payload if it is a single complete JSON object, otherwise null."""
    validated = F.transform(
        F.array(_envelope_values(payload)),
        lambda values: F.when(_is_complete_json(values), F.get(values, 0)),
    )
    return F.when(F.regexp_like(payload, F.lit(r"\A\s*+\{")), validated[0])


def _first_result_set(body: Column) -> Column:
    return F.get(body["resultSets"], 0)
