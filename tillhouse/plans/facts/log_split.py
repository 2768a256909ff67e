"""Split the app log into page, start, err, display, action and dirty outputs."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import to_local_date
from tillhouse.functions.fields import parse_epoch_millis
from tillhouse.operators.merging import latest, union_by_name
from tillhouse.plans.facts.new_visitors import (
    NewVisitorFlagRepair,
    define_first_record_state,
)
from tillhouse.session import default_settings, materialize
from tillhouse.sinks.external import to_kafka_messages
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.inputs import LOG_TOPIC
from tillhouse.sources.payloads import (
    with_column_no_inline,
    escape_numbers,
    string_struct_type,
    unescape_numbers,
)
from tillhouse.streaming.jobs import TableJob

# Fields copied into each page row's ``view`` struct, so that traffic reports can skip parsing the JSON body.
VIEW_FIELDS = {"common": ("vc", "ch", "ar"), "page": ("last_page_id", "during_time")}

_WRITE_SETTINGS = {
    # Keep partitions small, because a task's output is several times the size of its input.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Each task writes only a few days. One open writer per day and output avoids sorting the bodies.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

_SECTIONS = "('common', 'page', 'start', 'err', 'displays', 'actions')"

# The payload's top-level members as JSON text. Parsing values as strings is fast but drops the quotes around
# scalars, so the rare scalar other than an unquoted timestamp falls back to a lossless variant parse.
_MEMBERS = f"""transform_values(texts, (key, text) -> CASE
    WHEN key IN {_SECTIONS} AND (text IS NULL OR left(text, 2) IN ('{{"', '{{}}', '[{{', '[]'))
        OR key = 'ts' AND NOT contains(payload, text || '"')
    THEN '"' || key || '":' || coalesce(text, 'null')
    ELSE btrim(to_json(array(key)), '[]') || ':'
        || coalesce(to_json(from_json(shielded, 'map<string, variant>')[key]), 'null')
END)"""


def _with_members(messages: DataFrame) -> DataFrame:
    """Add maps of the payload's values (``texts``) and serialized key-value pairs (``members``), keyed by name.

    If the fast parse round-trips to the original payload, it lost no numbers or quotes and the slow path is skipped.
    """
    fast_path_expr = """transform_values(as_read, (key, text) -> '"' || key || '":' || coalesce(text, 'null'))"""
    parsed = messages.selectExpr("msg_id", "arrival_ms", "payload")
    for name, expr in {
        "as_read": "from_json(payload, 'map<string, string>')",
        "quick": fast_path_expr,
        "is_exact": "payload = '{' || concat_ws(',', map_values(quick)) || '}'",
        "shielded": f"if(is_exact, payload, {escape_numbers('payload')})",
        "is_shielded": "shielded <> payload",
        "texts": "if(is_shielded, from_json(shielded, 'map<string, string>'), as_read)",
        "members": f"if(is_exact, quick, {_MEMBERS})",
    }.items():
        parsed = parsed.selectExpr("*", f"{expr} AS {name}")
    return parsed


def _view_struct(prefix: str = "") -> str:
    """Return SQL that combines the `VIEW_FIELDS` of the section structs into one struct, unescaping numbers."""
    fields = {
        name: f"{prefix}{section}.{name}"
        for section, names in VIEW_FIELDS.items()
        for name in names
    }
    return f"struct({', '.join(f'{unescape_numbers(field)} AS {name}' for name, field in fields.items())})"


def parse_json_members(messages: DataFrame) -> DataFrame:
    """Parse each message once into its top-level ``members``, keeping invalid payloads in ``dirty``."""
    parsed = _with_members(messages.filter("payload IS NOT NULL")).selectExpr(
        "*",
        f"from_json(texts.common, '{string_struct_type(('mid', 'is_new', *VIEW_FIELDS['common']))}') AS common",
        f"from_json(texts.page, '{string_struct_type(('page_id', *VIEW_FIELDS['page']))}') AS page",
        f"{parse_epoch_millis('texts.ts')} AS ts",
    )
    is_valid = "(common.mid <> '' AND ts IS NOT NULL)"
    has_duplicate_page_id = (
        """substring_index(texts.page, '"page_id":', 2) <> texts.page"""
    )
    return parsed.selectExpr(
        "msg_id",
        f"if({is_valid}, NULL, payload) AS dirty",
        f"if({is_valid}, members, NULL) AS members",
        f"{to_local_date(f'if({is_valid}, ts, arrival_ms)')} AS day",
        f"{unescape_numbers('common.mid')} AS mid",
        "ts",
        f"{unescape_numbers('common.is_new')} AS sent_is_new",
        f"if({has_duplicate_page_id}, get_json_object(texts.page, '$.page_id'), page.page_id) AS page_id",
        f"{_view_struct()} AS view",
        "texts.start IS NOT NULL AS is_launch",
        "texts.err IS NOT NULL AS has_error",
        "is_shielded",
    )


def with_view_fields(pages: DataFrame) -> DataFrame:
    """Add the `VIEW_FIELDS` to page rows as columns, parsing the body only when ``view`` is null."""
    schema = ", ".join(
        f"{section} {string_struct_type(names)}"
        for section, names in VIEW_FIELDS.items()
    )
    parsed = pages.selectExpr(
        "*",
        f"if(view IS NULL, from_json({escape_numbers('body')}, '{schema}'), NULL) AS doc",
    )
    return parsed.withColumn(
        "view", F.expr(f"coalesce(view, {_view_struct('doc.')})")
    ).select(*pages.columns, "view.*")


def _member_value(member: str) -> str:
    return f"""substr(members.{member}, {len(f'"{member}":') + 1})"""


def _replace_json_member(json_object: str, name: str, variant_expr: str) -> str:
    """Return SQL that replaces top-level member ``name``. ``variant_expr`` can read the old value as ``old_<name>``."""
    members = f"from_json({json_object}, 'map<string, variant>')"
    replace_lambda = f"(key_{name}, old_{name}) -> if(key_{name} = '{name}', {variant_expr}, old_{name})"
    return f"coalesce(to_json(transform_values({members}, {replace_lambda})), {json_object})"


def _with_flag(common_json: str) -> str:
    return _replace_json_member(common_json, "is_new", "CAST(is_new AS variant)")


def _json_object_prefix(condition: str) -> str:
    """Return SQL for an unclosed JSON object of ``common`` and the members whose ``key`` matches ``condition``."""
    other_members = (
        f"map_values(map_filter(members, (key, _) -> key <> 'common' AND {condition}))"
    )
    return f"'{{' || concat_ws(',', common, {other_members})"


def _section_elements(section: str) -> str:
    """Return SQL for the elements of a page view's ``section`` array, which is empty for launch records."""
    return f"coalesce(if(is_launch, NULL, from_json({_member_value(section)}, 'array<string>')), array())"


def _with_item(df: DataFrame) -> DataFrame:
    """Extract ``item`` from each ``element``, skipping JSON parsing for strings in flat objects without escapes."""
    after_key = """substring_index(substring_index(element, '"item":', 2), '"item":', -1) AS after_name"""
    is_flat = r"startswith(element, '{') AND substring_index(element, '{', 2) = element AND NOT contains(element, '\\')"
    is_string = """endswith(element, '}') AND startswith(after_name, '"')"""
    string_value = """substring_index(substring_index(after_name, '"', 2), '"', -1)"""
    item_expr = f"if({is_string} AND {is_flat}, {string_value}, get_json_object(element, '$.item')) AS item"
    return df.selectExpr("*", after_key).selectExpr(*df.columns, item_expr)


def split_records(records: DataFrame) -> DataFrame:
    """Split repaired records into output rows. Bodies preserve all payload fields, including unknown ones."""
    flag_unchanged = "is_new <=> sent_is_new"
    repaired_common = _with_flag(escape_numbers(_member_value("common")))
    sections = records.selectExpr(
        "*",
        f"""if({flag_unchanged}, members.common, '"common":' || {repaired_common}) AS common""",
        f"{_section_elements('displays')} AS displays",
        f"{_section_elements('actions')} AS actions",
    )
    is_main_member = (
        "key <> 'err' AND (is_launch OR key NOT IN ('displays', 'actions'))"
    )
    context_prefix = _json_object_prefix("key IN ('page', 'ts')")
    record_columns = (
        "msg_id",
        "mid",
        "ts",
        "day",
        "is_new",
        "sent_is_new",
        "is_correction",
        "page_id",
    )
    body_prefixes = sections.selectExpr(
        *record_columns,
        "view",
        "is_launch",
        f"is_shielded OR NOT {flag_unchanged} AS is_shielded",
        f"if(has_error, {_json_object_prefix('true')}, NULL) AS whole",
        f"{_json_object_prefix(is_main_member)} AS main",
        f"if(cardinality(displays) + cardinality(actions) > 0, {context_prefix}, NULL) AS context",
        "cardinality(displays) AS display_ct",
        "displays || actions AS elements",
    )
    # ``place`` is -1 for the error, 0 for the launch or page view, and 1..n for the displays and actions.
    exploded = body_prefixes.selectExpr(
        "*",
        "explode(sequence(if(whole IS NULL, 0, -1), cardinality(elements))) AS place",
    )
    target = """CASE WHEN place < 0 THEN 'err' WHEN place = 0 THEN if(is_launch, 'start', 'page')
        WHEN place <= display_ct THEN 'display' ELSE 'action' END"""
    element_json = """if(startswith(element, '{"') OR element = '{}', element, btrim(to_json(array(element)), '[]'))"""
    element_body = f"""context || ',"' || target || '":' || {element_json}"""
    outputs = _with_item(
        exploded.selectExpr(
            "*", f"{target} AS target", "get(elements, place - 1) AS element"
        )
    ).selectExpr(
        *record_columns,
        "is_shielded",
        "target",
        "if(place > display_ct, place - display_ct, greatest(place, 0)) AS pos",
        "item",
        f"CASE WHEN place < 0 THEN whole WHEN place = 0 THEN main ELSE {element_body} END || '}}' AS body",
        "if(target = 'page', view, NULL) AS view",
    )
    unescaped = {
        name: F.expr(f"if(is_shielded, {unescape_numbers(name)}, {name})")
        for name in ("page_id", "item", "body")
    }
    return outputs.withColumns(unescaped).drop("is_shielded")


class LogSplit(TableJob):
    """Validate the app log, repair the new-visitor flag and write one output per row type.

    When a late-arriving record changes a device's first-seen day, rows whose flag changes are re-emitted
    with ``is_correction`` set and replace the earlier versions.
    """

    name = "log_split"
    publishes = "outputs"
    first_records = define_first_record_state("dwd_log_first_records")
    outputs = KeyedTable(
        "dwd_log",
        f"""msg_id bigint, target string, pos int, mid string, ts bigint, is_new string, page_id string,
        item string, body string, view {string_struct_type(chain(*VIEW_FIELDS.values()))},
        sent_is_new string, is_correction boolean, revision bigint, day date""",
        split_by="target",
        partition_by="day",
        # Bodies, ids and timestamps are high-cardinality, so dictionary encoding would just fall back to plain.
        write_options={"parquet.enable.dictionary": "false"},
        key=("day", "msg_id", "target", "pos"),
        merge=partial(latest, order=["revision"]),
    )

    def source(self) -> DataFrame:
        return parse_json_members(self.inputs.stream(LOG_TOPIC))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        messages = materialize(batch)
        valid_records = messages.filter("dirty IS NULL")
        dirty_records = messages.filter("dirty IS NOT NULL").selectExpr(
            "msg_id",
            "day",
            "'dirty' AS target",
            "0 AS pos",
            "dirty AS body",
            "false AS is_correction",
        )
        with self.first_records.updating(valid_records, batch_id) as first_records:
            repair = NewVisitorFlagRepair(*first_records, batch_id)
            # Rebalance by day before splitting to shuffle less data: output rows duplicate much of the payload.
            outputs = split_records(
                repair.repaired(valid_records).hint("rebalance", "day")
            )
            dirty_and_corrected = union_by_name(
                dirty_records, self._corrected(repair)
            ).hint("rebalance", "target", "day")
            with default_settings(batch.sparkSession, _WRITE_SETTINGS):
                self.outputs.write(
                    union_by_name(outputs, dirty_and_corrected), batch_id
                )

    def _corrected(self, repair: NewVisitorFlagRepair) -> DataFrame | None:
        corrections = repair.corrections(self.outputs)
        if corrections is None:
            return None
        escaped = with_column_no_inline(
            self.outputs.merged(corrections), escape_numbers("body"), "shielded"
        )
        body_expr = _replace_json_member(
            "shielded", "common", f"try_parse_json({_with_flag('to_json(old_common)')})"
        )
        return (
            escaped.withColumn("body", F.expr(body_expr))
            .withColumn("body", F.expr(unescape_numbers("body")))
            .drop("shielded")
        )

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("view", "sent_is_new", "is_correction", "revision", "day")

    def outgoing(self, df: DataFrame) -> DataFrame:
        """Convert bodies to Kafka messages, one topic per output. Corrections reuse the original message key."""
        return to_kafka_messages(
            df, "'log_' || target", "to_json(struct(msg_id, pos))", "body"
        )


def log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all six log outputs, with ``target`` identifying the output."""
    return LogSplit.run_once(spark, data_dir)
