"""Normalize chat records with different layouts into (role, text) turns, in native Spark.

A layout declares the field paths of its turns. Each record's nested paths are intersected with a
layout's required paths and hashed, and the first layout with a matching schema fingerprint is
selected. A single pass can therefore convert a table that mixes rows from different datasets.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from placemill.llm.rows import bind, with_struct_fields


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed role, whose text is the values of `fields` joined by blank lines.

    Each field is a dotted path, with a trailing `?` if it is optional. A turn with only optional
    fields is omitted when they are all empty.
    """

    role: str
    fields: Sequence[str]

    def paths(self) -> Iterator[str]:
        yield from self.fields

    def turns(self, record: Column) -> Column:
        values = (_get(record, name.rstrip("?"), "string") for name in self.fields)
        text = F.concat_ws("\n\n", F.array_remove(F.array(*values), ""))
        turn_array = F.array(
            F.struct(F.lit(self.role).alias("role"), text.alias("text"))
        )
        is_optional = all(name.endswith("?") for name in self.fields)
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if is_optional
            else turn_array
        )


@dataclass(frozen=True)
class MessageTurn:
    """A turn with its own role field. Its text is a string or a list of parts with a `text` field."""

    role: str
    text: str
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> Iterator[str]:
        yield from (self.role, f"{self.text}?", f"{self.text}[].text?")

    def turns(self, record: Column) -> Column:
        role = raw_role = F.coalesce(_get(record, self.role, "string"), F.lit(""))
        for alias, canonical_role in self.renamed_roles.items():
            role = F.when(raw_role == alias, canonical_role).otherwise(role)
        joined_parts = F.array_join(
            _get(record, self.text, "array<struct<text: string>>")["text"], "\n"
        )
        text = F.coalesce(joined_parts, _get(record, self.text, "string"), F.lit(""))
        return F.array(F.struct(role.alias("role"), text.alias("text")))


@dataclass(frozen=True)
class RepeatedTurns:
    """Turns extracted by applying `parts` to each element of the array at `path`."""

    path: str
    parts: Sequence[FixedRoleTurn | MessageTurn]

    def paths(self) -> Iterator[str]:
        yield from (
            f"{self.path}[].{subpath}"
            for part in self.parts
            for subpath in part.paths()
        )

    def turns(self, record: Column) -> Column:
        elements = _get(record, self.path, "array<variant>")
        return F.flatten(
            F.transform(elements, lambda element: _extract_turns(self.parts, element))
        )


Layout = Sequence[FixedRoleTurn | MessageTurn | RepeatedTurns]

_SYSTEM_TURN = FixedRoleTurn("system", ["system?"])
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS: Mapping[str, Layout] = {
    "messages": [
        _SYSTEM_TURN,
        RepeatedTurns("messages", [MessageTurn("role", "content")]),
    ],
    "speakers": [
        _SYSTEM_TURN,
        RepeatedTurns("conversations", [MessageTurn("from", "value", _ROLE_ALIASES)]),
    ],
    "exchanges": [
        _SYSTEM_TURN,
        RepeatedTurns(
            "dialog.turns",
            [
                FixedRoleTurn("user", ["user"]),
                FixedRoleTurn("assistant", ["assistant"]),
            ],
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", ["instruction", "input?", "context?"]),
        FixedRoleTurn("assistant", ["output"]),
    ],
    "instruction_response": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", ["instruction", "input?", "context?"]),
        FixedRoleTurn("assistant", ["response"]),
    ],
    "prompt_completion": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", ["prompt"]),
        FixedRoleTurn("assistant", ["completion"]),
    ],
    "prompt_response": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", ["prompt"]),
        FixedRoleTurn("assistant", ["response"]),
    ],
    "question_answer": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", ["context?", "question"]),
        FixedRoleTurn("assistant", ["answer"]),
    ],
}


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add `field_paths`, `fingerprint`, `layout` and `turns` for JSON strings, variants or structs.

    A layout matches if the record has all its required paths, regardless of extra fields. The first
    match is used. `fingerprint` is the hash of the record's paths that appear in any layout.

    Null roles and texts become empty strings. Records that are null, invalid JSON or of an unknown
    layout are kept with null `layout` and `turns`; use their `field_paths` to declare a new layout.
    Long texts are not truncated, but records over Spark's 128 MiB variant limit are treated as
    invalid JSON. Rows are converted independently, so duplicates are preserved and empty input
    returns no rows. New columns overwrite existing columns with the same names.
    """
    paths_by_layout = {
        name: {p for part in layouts[name] for p in part.paths()} for name in layouts
    }
    known_paths = sorted(
        {path.rstrip("?") for paths in paths_by_layout.values() for path in paths}
    )
    max_depth = max(1 + path.count(".") + path.count("[") for path in known_paths)

    def matches_layout(name: str, paths: Column) -> Column:
        required = F.lit(
            sorted(path for path in paths_by_layout[name] if not path.endswith("?"))
        )
        return _schema_fingerprint(
            F.array_intersect(paths, required)
        ) == _schema_fingerprint(required)

    def apply_layout(record: Column, paths: Column) -> Column:
        def build_result(layout: Column) -> Column:
            layout_turns = (
                F.when(layout == name, _extract_turns(layouts[name], record))
                for name in layouts
            )
            return F.struct(
                paths.alias("field_paths"),
                _schema_fingerprint(F.array_intersect(paths, F.lit(known_paths))).alias(
                    "fingerprint"
                ),
                layout.alias("layout"),
                F.coalesce(*layout_turns).alias("turns"),
            )

        return bind(
            F.coalesce(
                *(F.when(matches_layout(name, paths), name) for name in layouts)
            ),
            build_result,
        )

    def normalize_record(record: Column) -> Column:
        paths = F.sort_array(
            F.array_compact(_leaf_paths(record, F.lit(None), max_depth))
        )
        return bind(paths, lambda field_paths: apply_layout(record, field_paths))

    source = F.col(column)
    data_type = records.schema[column].dataType
    if not isinstance(data_type, VariantType):
        # `to_json` drops null struct fields, which is needed when a schema merges several layouts.
        source = F.try_parse_json(
            source if isinstance(data_type, StringType) else F.to_json(source)
        )
    return with_struct_fields(records, bind(source, normalize_record))


def collect_messages(turns: DataFrame) -> DataFrame:
    """Group (conv_id, turn, role, text) rows by conv_id into a `messages` array of (role, content).

    Messages are sorted by turn (nulls last), then by role and text (nulls treated as empty).
    Duplicates are preserved, and rows with a null id form one conversation. Each conversation is
    one training example, so it must fit in a single row.
    """
    message = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    sorted_messages = F.sort_array(F.collect_list(message))
    messages = F.transform(
        sorted_messages, lambda entry: entry.dropFields("unnumbered", "turn")
    )
    return turns.groupBy("conv_id").agg(messages.alias("messages"))


def _get(record: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", data_type)


def _extract_turns(layout: Layout, record: Column) -> Column:
    return F.concat(*(part.turns(record) for part in layout))


def _schema_fingerprint(sorted_paths: Column) -> Column:
    return F.xxhash64(F.array_join(sorted_paths, ","))


def _leaf_paths(value: Column, path: Column, max_depth: int) -> Column:
    """Return a variant's distinct leaf paths in `a.b[].c` notation, up to `max_depth` levels."""
    leaf = F.array(path.cast("string"))
    if not max_depth:
        return leaf

    def make_child(child_path: Column, child_value: Column) -> Column:
        return F.struct(child_path.alias("path"), child_value.alias("value"))

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    children = F.coalesce(
        F.transform(
            fields,
            lambda entry: make_child(
                F.concat_ws(".", path, entry["key"]), entry["value"]
            ),
        ),
        F.transform(
            elements,
            lambda element: make_child(F.concat_ws("", path, F.lit("[]")), element),
        ),
    )
    child_paths = F.transform(
        children,
        lambda child: _leaf_paths(child["value"], child["path"], max_depth - 1),
    )
    return F.coalesce(F.array_distinct(F.flatten(child_paths)), leaf)
