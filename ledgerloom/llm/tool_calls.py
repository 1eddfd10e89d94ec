"""Convert chat logs with tool use into ordered, validated canonical JSON lines using only built-in functions.

Assistant messages contain tool calls and tool messages contain results, in any order:

    <tool_call>{"id": "b", "name": "fetch", "arguments": {"url": "..."}, "depends_on": ["a"]}</tool_call>
    <tool_response>{"id": "b", "content": ...}</tool_response>

Linking and ordering use only metadata (ids and dependencies). The message text is read a second time and
shuffled once to join it to the computed positions, and is only then validated and serialised. No step
collects a conversation into a single row or task, so conversations can be of any length.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    get,
    inline,
    lit,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.documents import step, text_or_empty
from ledgerloom.llm.expressions import bind
from ledgerloom.llm.json_schema import Schema, find_violations
from ledgerloom.operators.keyed import skew_join
from ledgerloom.operators.ordered import row_number, with_running_aggregates

# An unclosed tag, as in a truncated message, matches to the end of the text.
_TAG_PATTERN_BY_ROLE = {
    role: f"<{tag}>([^<]*+(?:<(?!/{tag}>)[^<]*+)*+)(?:</{tag}>)?"
    for role, tag in {"assistant": "tool_call", "tool": "tool_response"}.items()
}
# Calls in or downstream of a dependency cycle sort last within their message.
_MAX_LEVEL = 2**31 - 1


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Split messages (`conv_id`, `turn`, `role`, `text`) into one row per prose message, tool call and result.

    Returns `conv_id`, `position` (zero-based), the original `turn`, `kind`, `call_id`, `problems` and
    `json` (sorted keys, no whitespace). Other columns are dropped. Turn order is preserved, nulls first.
    A message's prose precedes its calls, each call follows its dependencies, and each result directly
    follows its call, regardless of where it was logged. `tools` maps tool names to argument schemas.

    Invalid lines are flagged rather than dropped. `problems` can contain: unreadable, missing_id, duplicate_id
    (the first occurrence wins), unknown_tool, schema errors from `find_violations`, cyclic_dependency,
    unmet_dependency (no call in this or an earlier message has the id), missing_result and orphan_result.

    Null text is treated as empty, a null role is omitted from the JSON, and null `conv_id`s form one conversation.
    Duplicate rows are removed. Distinct messages in the same turn are identified and ordered by a 64-bit hash.
    """
    message_key = struct(
        "conv_id", "turn", xxhash64("role", text_or_empty()).alias("hash")
    ).alias("message")
    texts = messages.select(message_key, "role", text_or_empty().alias("text"))

    metadata = texts.select("message", _line_metadata().alias("lines")).dropDuplicates(
        ["message"]
    )
    linked = _resolve_links(step(metadata.select("message", inline("lines"))))
    ordered = with_running_aggregates(
        step(linked), ["conv_id"], ["place", "kind"], number=row_number()
    )
    annotation = struct(
        "index", (col("number") - 1).alias("position"), "kind", "problems"
    )
    line_annotations = ordered.groupBy("message").agg(
        collect_list(annotation).alias("verdicts")
    )

    annotated = texts.dropDuplicates(["message"]).join(line_annotations, "message")
    lines = annotated.select(
        "message.conv_id", "message.turn", inline(_render_lines(col("verdicts"), tools))
    )
    return lines.select(
        "conv_id", "position", "turn", "kind", "call_id", "problems", "json"
    )


def _line_metadata() -> Column:
    """Build the metadata for each line of a message. `needs` lists a call's dependencies outside the message."""

    def make_line(
        kind: str, index: Column, level: Column, call_id: Column, external_deps: Column
    ) -> Column:
        return _make_struct(
            kind=lit(kind),
            index=index,
            level=level,
            call_id=call_id,
            needs=external_deps,
        )

    def build_call_lines(ids: Column, dependencies: Column) -> Column:
        def with_levels(dep_indexes: Column, levels: Column) -> Column:
            def make_call_line(call_id: Column, i: Column) -> Column:
                return make_line(
                    "call",
                    i,
                    levels[i],
                    call_id,
                    F.filter(dependencies[i], lambda _, j: dep_indexes[i][j] < 0),
                )

            return transform(ids, make_call_line)

        positions = transform(
            dependencies,
            lambda deps: transform(deps, lambda dep: array_position(ids, dep) - 1),
        )
        return bind(
            positions,
            lambda indexes: bind(
                _topological_levels(indexes),
                lambda levels: with_levels(indexes, levels),
            ),
        )

    def build_tag_lines(tags: Column) -> Column:
        calls = bind(
            tags["id"],
            lambda ids: bind(
                transform(tags, _parse_dependencies),
                lambda deps: build_call_lines(ids, deps),
            ),
        )
        results = transform(
            tags, lambda tag, i: make_line("result", i, sort_first, tag["id"], no_deps)
        )
        return when(col("role") == "assistant", calls).otherwise(results)

    sort_first = lit(-1)
    no_deps = array().cast("array<string>")
    has_prose = bind(
        _extract_prose(), lambda prose: (prose == col("text")) | prose.rlike(r"\S")
    )
    prose_line = when(
        has_prose,
        make_line("message", sort_first, sort_first, lit(None).cast("string"), no_deps),
    )
    return concat(
        array_compact(array(prose_line)), bind(_parse_tags(), build_tag_lines)
    )


def _topological_levels(dep_indexes: Column) -> Column:
    """Compute each call's level with Kahn's algorithm: 0 without dependencies, null in or downstream of a cycle.

    A negative dependency index refers to a call in another message and does not affect the level.
    """

    def update_levels(levels: Column) -> Column:
        def compute_level(deps: Column) -> Column:
            dep_levels = transform(deps, lambda i: when(i < 0, -1).otherwise(levels[i]))
            max_dep_level = coalesce(array_max(dep_levels), lit(-1))
            return when(
                forall(dep_levels, lambda level: level.isNotNull()), max_dep_level + 1
            )

        next_levels = zip_with(
            levels,
            dep_indexes,
            lambda level, deps: coalesce(level, compute_level(deps)),
        )
        return bind(
            next_levels,
            lambda updated: _make_struct(levels=updated, has_moved=updated != levels),
        )

    initial = _make_struct(
        levels=array_repeat(lit(None).cast("int"), size(dep_indexes)),
        has_moved=lit(True),
    )
    final = aggregate(
        dep_indexes,
        initial,
        lambda acc, _: when(acc["has_moved"], update_levels(acc["levels"])).otherwise(
            acc
        ),
    )
    return final["levels"]


def _resolve_links(lines: DataFrame) -> DataFrame:
    """Add linking `problems` and the sort key `place` to the line metadata. A result inherits its call's sort key."""

    def link_key(id_col: str) -> Column:
        return struct("message.conv_id", col(id_col).alias("call_id"))

    def first_occurrence(kind: str) -> Column:
        return F.min(when(col("kind") == kind, col("place"))).alias(f"first_{kind}")

    sort_key = struct(
        "message", coalesce("level", lit(_MAX_LEVEL)).alias("level"), "index"
    )
    lines = lines.withColumns({"place": sort_key, "link": link_key("call_id")})
    links = step(
        lines.filter("call_id is not null")
        .groupBy("link")
        .agg(first_occurrence("call"), first_occurrence("result"))
    )
    links = links.hint("shuffle_hash")

    deps = lines.select(
        "message", "place", explode("needs").alias("needed")
    ).withColumn("link", link_key("needed"))
    unmet_deps = deps.join(links, "link", "left").filter(
        "first_call is null or first_call.message > message"
    )
    unmet_deps = step(
        unmet_deps.select("place", lit(True).alias("is_unmet")).distinct()
    )

    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    is_first = col("place") == when(is_call, col("first_call")).otherwise(
        col("first_result")
    )
    problems = _true_condition_names(
        cyclic_dependency=col("place.level") == _MAX_LEVEL,
        duplicate_id=~is_first,
        unmet_dependency=col("is_unmet"),
        missing_result=is_call & is_first & col("first_result").isNull(),
        orphan_result=is_result & is_first & col("first_call").isNull(),
    )
    return skew_join(
        lines.join(links, "link", "left"), unmet_deps, ["place"], "left"
    ).select(
        "place.message.conv_id",
        "place.message",
        "place.index",
        "kind",
        coalesce(when(is_result & is_first, col("first_call")), "place").alias("place"),
        problems.alias("problems"),
    )


def _render_lines(line_annotations: Column, tools: Mapping[str, Schema]) -> Column:
    """Render each annotated line of a message with its JSON and its combined validation and linking problems."""

    def render_line(annotation: Column, tag: Column) -> Column:
        prose = _make_struct(
            json=_to_canonical_json(role=col("role"), content=_extract_prose()),
            problems=array(),
        )
        content = when(annotation["kind"] == "call", _render_call(tag, tools)).when(
            annotation["kind"] == "result", _render_result(tag)
        )
        metadata = {
            "position": annotation["position"],
            "kind": annotation["kind"],
            "call_id": tag["id"],
        }
        return bind(
            content.otherwise(prose),
            lambda body: _make_struct(
                **metadata,
                problems=concat(body["problems"], annotation["problems"]),
                json=body["json"],
            ),
        )

    return bind(
        _parse_tags(),
        lambda tags: transform(
            line_annotations, lambda x: render_line(x, get(tags, x["index"]))
        ),
    )


def _render_call(tag: Column, tools: Mapping[str, Schema]) -> Column:
    def validate_and_render(name: Column, arguments: Column) -> Column:
        checks = [
            when(name == tool, find_violations(arguments, schema))
            for tool, schema in tools.items()
        ]
        violations = coalesce(
            *checks, _true_condition_names(unknown_tool=tag["fields"].isNotNull())
        )
        json = _to_canonical_json(
            role=lit("assistant"),
            tool_call_id=tag["id"],
            name=name,
            arguments=when(tag["fields"].isNotNull(), arguments),
            depends_on=bind(
                _parse_dependencies(tag), lambda deps: when(size(deps) > 0, deps)
            ),
            raw=_unparsed_text(tag),
        )
        return _make_struct(
            json=json, problems=concat(_parse_problems(tag), violations)
        )

    name = _as_string(tag["fields"]["name"])
    return bind(
        name,
        lambda tool: bind(
            _parse_arguments(tag),
            lambda arguments: validate_and_render(tool, arguments),
        ),
    )


def _render_result(tag: Column) -> Column:
    content = tag["fields"]["content"]
    json = _to_canonical_json(
        role=lit("tool"),
        tool_call_id=tag["id"],
        content=content,
        raw=_unparsed_text(tag),
    )
    return _make_struct(json=json, problems=_parse_problems(tag))


def _extract_prose() -> Column:
    """Return the message text with the tags for its role removed."""
    stripped = [
        when(col("role") == role, regexp_replace("text", pattern, ""))
        for role, pattern in _TAG_PATTERN_BY_ROLE.items()
    ]
    return coalesce(*stripped, "text")


def _parse_tags() -> Column:
    """Parse each tag for the message's role into its `raw` text and, if that is a JSON object, its `fields` and `id`."""

    def parse_tag(raw: Column) -> Column:
        fields = try_variant_get(try_parse_json(raw), "$", "map<string, variant>")
        return bind(
            fields,
            lambda parsed: _make_struct(
                raw=raw, fields=parsed, id=_as_string(parsed["id"])
            ),
        )

    def extract_tag_bodies(role: str) -> Column:
        return when(
            col("role") == role,
            regexp_extract_all("text", lit(_TAG_PATTERN_BY_ROLE[role]), 1),
        )

    return transform(
        coalesce(*map(extract_tag_bodies, _TAG_PATTERN_BY_ROLE), array()), parse_tag
    )


def _parse_arguments(tag: Column) -> Column:
    """Parse a call's arguments, which some models encode as a JSON string. Default to an empty object if missing."""
    raw_args = coalesce(tag["fields"]["arguments"], parse_json(lit("{}")))
    return coalesce(
        when(
            schema_of_variant(raw_args) == "STRING",
            try_parse_json(_as_string(raw_args)),
        ),
        raw_args,
    )


def _parse_dependencies(tag: Column) -> Column:
    """Return the sorted, distinct ids in `depends_on`, which may be a list or a single id."""
    depends_on = tag["fields"]["depends_on"]
    dep_ids = coalesce(
        depends_on.try_cast("array<string>"), array(_as_string(depends_on))
    )
    return sort_array(array_distinct(array_compact(dep_ids)))


def _parse_problems(tag: Column) -> Column:
    return _true_condition_names(
        unreadable=tag["fields"].isNull(),
        missing_id=tag["fields"].isNotNull() & tag["id"].isNull(),
    )


def _unparsed_text(tag: Column) -> Column:
    return when(tag["fields"].isNull(), tag["raw"])


def _as_string(value: Column) -> Column:
    return value.try_cast("string")


def _make_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _true_condition_names(**conditions: Column) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def _to_canonical_json(**fields: Column) -> Column:
    """Serialise the non-null fields as a JSON object with sorted keys. Variant keys are already sorted at every depth."""
    return to_json(
        _make_struct(**{name: fields[name] for name in sorted(fields)}),
        {"ignoreNullFields": "true"},
    )
