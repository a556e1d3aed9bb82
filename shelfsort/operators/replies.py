"""Parse raw annotator replies: select one attempt per batch and extract the answer per name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsort.functions.labels import LABELS, OTHER, canonical_label
from shelfsort.functions.numbers import round4
from shelfsort.functions.sql import aggregate, literal, unpack
from shelfsort.functions.text import is_decimal, name_to_key, strip
from shelfsort.operators.annotation import ANSWER_COLUMNS
from shelfsort.operators.keys import KEY

MAX_ATTEMPTS = 3
DEFAULT_CONFIDENCE = 0.5
IS_VALID_ATTEMPT = f"attempt BETWEEN 1 AND {MAX_ATTEMPTS}"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_JSON_OBJECT_PATTERN = r"(?s)\A[^{]*+(\{.*\})"
_QUOTED_BRACE_PATTERN = r'"(?:\{|\\u007[bB])'
_NUMERIC_CONFIDENCE_PATTERN = r'("confidence"\s*+:\s*+)(-?[0-9][-+.eE0-9]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_ITEM_SCHEMA = "index variant, label string, confidence string, rationale string"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add ``readable`` and ``items`` (the JSON text of each item, or null if there is no list).

    A reply is readable if its text from the first to the last brace is exactly one JSON object.
    Spark's parser stops after one value, so the span is wrapped in a two-element array ending in a
    sentinel, which is reached only if nothing follows the object.
    """
    with_sentinel = """concat('[', _span, ',"', md5(_span), '"]')"""
    parsed_array = (
        f"from_json({with_sentinel}, 'array<string>', {_STRICT_JSON_OPTIONS})"
    )
    # Quote numeric confidences to preserve their digits even where a double would overflow.
    quoted = (
        f"""regexp_replace(_span, {literal(_NUMERIC_CONFIDENCE_PATTERN)}, '$1"$2"')"""
    )
    # String items lose their quotes when parsed and could be mistaken for objects. Detect them by
    # also parsing a copy of the reply in which each string's leading brace is masked.
    masked = f"""nullif(regexp_replace(_span, {literal(_QUOTED_BRACE_PATTERN)}, '"_'), _span)"""
    raw_items, masked_items = (
        f"from_json({span}, 'items array<string>', {_STRICT_JSON_OPTIONS}).items"
        for span in (quoted, masked)
    )
    objects = f"""zip_with({raw_items}, coalesce({masked_items}, array()), (text, probe) ->
        if(startswith(probe, '_'), NULL, text))"""
    result = f"struct(_readable, if(_readable, {objects}, NULL))"
    return replies.selectExpr(
        "*",
        f"nullif(regexp_extract(response, {literal(_JSON_OBJECT_PATTERN)}), '') AS _span",
        f"coalesce(get({parsed_array}, 1) = md5(_span), false) AS _readable",
    ).selectExpr("* EXCEPT (_span, _readable)", unpack(result, "readable", "items"))


def resolve_batch_status(
    requests: DataFrame, replies: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per ``batch_id`` in either log, with its ``status`` and selected reply.

    The readable reply with the lowest attempt number is selected. The status is ``orphan`` if there
    is no request, ``ok`` or ``invalid`` depending on whether that reply has an item list,
    ``failed`` if all attempts were unreadable, and otherwise ``pending``. Request columns are
    passed through.
    """
    is_valid_attempt = f"attempt BETWEEN 1 AND {max_attempts}"
    per_batch = aggregate(
        parse_replies(replies),
        ["batch_id"],
        f"size(collect_set(if({is_valid_attempt}, attempt, NULL))) AS attempts",
        f"min_by((attempt, items, received_at), if(readable AND {is_valid_attempt}, attempt, NULL)) AS used",
    )
    return requests.join(per_batch, "batch_id", "full").selectExpr(
        "* EXCEPT (attempts, used)",
        f"""CASE WHEN category_names IS NULL THEN 'orphan'
            WHEN used.items IS NOT NULL THEN 'ok'
            WHEN used IS NOT NULL THEN 'invalid'
            WHEN attempts = {max_attempts} THEN 'failed'
            ELSE 'pending' END AS status""",
        "coalesce(attempts, 0) AS n_attempts",
        "if(status <> 'orphan', used.attempt, NULL) AS used_attempt",
        "if(status = 'ok', used.items, NULL) AS items",
        "used.received_at AS received_at",
    )


def parse_answers(
    batches: DataFrame, *keep_cols: str, labels: tuple[str, ...] = LABELS
) -> DataFrame:
    """Return one normalized answer per ``batch_id`` and ``item_index``, plus ``keep_cols``.

    ``batches`` must have ``category_names`` and ``items``. Items without a valid index are dropped,
    and duplicate indexes are resolved by keeping the last item.
    """
    items = batches.selectExpr("*", "posexplode(items) AS (_at, _json)").selectExpr(
        "*",
        f"from_json(if(startswith(_json, '{{'), _json, NULL), '{_ITEM_SCHEMA}') AS _item",
        f"{strip('string(_item.index)')} AS _index",
        f"{strip('_item.confidence')} AS _confidence",
    )
    is_valid_index = (
        f"if(schema_of_variant(_item.index) = 'STRING',"
        f" _index RLIKE {literal(_INTEGER_PATTERN)}, {is_decimal('_index')})"
    )
    confidence = f"if({is_decimal('_confidence')}, double(_confidence), {literal(DEFAULT_CONFIDENCE)})"
    index = f"if({is_valid_index}, try_cast(double(_index) AS int), NULL)"
    fields = f"struct({index}, greatest(0D, least(1D, {confidence})), _item.label, _item.rationale)"
    valid_items = items.selectExpr(
        "*", unpack(fields, "item_index", "_clamped", "_label", "_rationale")
    ).filter("item_index BETWEEN 1 AND size(category_names)")
    answer_exprs = [
        f"{name_to_key('category_names[item_index - 1]')} AS {KEY}",
        f"coalesce({canonical_label('_label', labels)}, '{OTHER}') AS llm_label",
        f"{round4('_clamped')} AS llm_confidence",
        f"coalesce({strip('_rationale')}, '') AS llm_rationale",
        *keep_cols,
    ]
    last_answer = f"max_by(struct({', '.join(answer_exprs)}), _at) AS answer"
    return aggregate(valid_items, ["batch_id", "item_index"], last_answer).selectExpr(
        "batch_id", "item_index", "answer.*"
    )


def get_outcomes_by_name(batches: DataFrame) -> DataFrame:
    """Return each requested name with its batch's attempt count, status and answer, if any."""
    names = batches.selectExpr(
        "*", "posexplode(category_names) AS (at, name)"
    ).selectExpr(
        f"{name_to_key('name')} AS {KEY}",
        "batch_id",
        "at + 1 AS item_index",
        "n_attempts",
        "status",
    )
    return names.join(
        parse_answers(batches).drop(KEY), ["batch_id", "item_index"], "left"
    )


def newest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest answer for each non-blank key. This deduplication is idempotent."""
    order_cols = "received_at, batch_id, item_index"
    latest = f"max(struct({order_cols}, {', '.join(ANSWER_COLUMNS)})) AS newest"
    return aggregate(answers.filter(f"{KEY} <> ''"), [KEY], latest).selectExpr(
        KEY, "newest.*"
    )


def get_latest_logged_answers(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the latest answer for each key from the request and reply logs."""
    return newest_answers(
        parse_answers(resolve_batch_status(requests, replies), "received_at")
    )
