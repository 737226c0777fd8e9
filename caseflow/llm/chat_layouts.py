"""Normalize chat records in different layouts to canonical turns, each with a ``role`` and a ``text``.

Each record is a JSON string. Its schema fingerprint is a hash of its nested field paths, such as
``messages[].content``, and selects the layout used to extract its turns. Layouts are declarative and are
compiled to Spark expressions. Fields that no layout references, such as IDs and scores, are not fingerprinted.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tasks import make_text_udf

_PARAGRAPH_BREAK = "\n\n"


@dataclass(frozen=True)
class TurnSpec:
    """Extraction rules for a turn: the paths to its text fields, and either a fixed ``role`` or a ``role_path``.

    If ``each`` is set to an array path, every element produces a turn and the other paths are relative to that
    element. An ``optional`` turn is dropped if its text is empty.
    """

    texts: tuple[str, ...]
    role: str = ""
    role_path: str | None = None
    each: str | None = None
    optional: bool = False

    @property
    def paths(self) -> set[str]:
        """All field paths read for this turn, relative to the record root."""
        prefix = f"{self.each}." if self.each else ""
        return {prefix + path for path in (*self.texts, self.role_path) if path}


@dataclass(frozen=True)
class ChatLayout:
    """A chat record layout: its required field paths, ordered turn specs and role aliases."""

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)
    ignored: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        """All field paths allowed by this layout."""
        return set(self.ignored).union(*(spec.paths for spec in self.turns))

    def fingerprints(self) -> Iterator[str]:
        """Yield a fingerprint for the required paths combined with each subset of the optional paths."""
        optional_paths = sorted(self.paths - set(self.required))
        for size in range(len(optional_paths) + 1):
            for subset in combinations(optional_paths, size):
                yield hashlib.sha256(
                    "\n".join(sorted([*self.required, *subset])).encode()
                ).hexdigest()


_SYSTEM_TURN = TurnSpec(("system",), "system", optional=True)
LAYOUTS = (
    ChatLayout("turn", ("role",), (TurnSpec(("text", "content"), role_path="role"),)),
    ChatLayout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_TURN,
            TurnSpec(
                ("content", "content[].text"), role_path="role", each="messages[]"
            ),
        ),
        ignored=("prompt", "text"),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (_SYSTEM_TURN, TurnSpec(("value",), role_path="from", each="conversations[]")),
        roles={"human": "user", "gpt": "assistant"},
    ),
    ChatLayout(
        "parts",
        ("contents[].role", "contents[].parts[].text"),
        (TurnSpec(("parts[].text",), role_path="role", each="contents[]"),),
        roles={"model": "assistant"},
    ),
    ChatLayout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "input", "context"), "user"),
            TurnSpec(("output", "response"), "assistant"),
        ),
        ignored=("text",),
    ),
    ChatLayout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion", "response"), "assistant"),
        ),
    ),
    ChatLayout(
        "question",
        ("question",),
        (
            _SYSTEM_TURN,
            TurnSpec(("context", "question"), "user"),
            TurnSpec(("answer", "response"), "assistant"),
        ),
    ),
)


def to_turns(records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS) -> DataFrame:
    """Derive ``fingerprint``, ``layout`` and ``turns`` for rows of ``conv_id``, ``position`` and a JSON ``record``.

    A record may contain a full conversation or just the segment at ``position``. Null text and roles become empty
    strings. Records that are null, are not JSON objects or match no layout get a null layout and null turns; their
    ``paths`` column shows the fields a new layout would need to cover. No rows are shuffled or dropped.
    """
    layout_lookup = _layouts_by_fingerprint(layouts)
    known_paths = F.lit(sorted(set().union(*(layout.paths for layout in layouts))))
    record = F.make_valid_utf8("record")
    paths = make_text_udf(records.sparkSession, _field_paths, "array<string>")(record)
    parsed_df = records.select(
        "conv_id",
        "position",
        paths.alias("paths"),
        F.try_parse_json(record).alias("record"),
    )
    fingerprint = F.sha2(
        F.array_join(F.array_intersect(known_paths, "paths"), "\n"), 256
    )
    layout_name = F.try_element_at(
        F.map_from_arrays(F.lit([*layout_lookup]), F.lit([*layout_lookup.values()])),
        F.col("fingerprint"),
    )
    turns = F.coalesce(
        *(
            F.when(
                F.col("layout") == layout.name, _extract_turns(F.col("record"), layout)
            )
            for layout in layouts
        )
    )
    return (
        parsed_df.withColumn("fingerprint", fingerprint)
        .withColumn("layout", F.when(F.col("record").isNotNull(), layout_name))
        .select(
            "conv_id",
            "position",
            "paths",
            "fingerprint",
            "layout",
            turns.alias("turns"),
        )
    )


def _layouts_by_fingerprint(layouts: Sequence[ChatLayout]) -> dict[str, str]:
    layout_lookup = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if layout_lookup.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"The layouts {layout_lookup[fingerprint]} and {layout.name} fit the same records."
                )
    return layout_lookup


def _extract_turns(record: Column, layout: ChatLayout) -> Column:
    def apply_spec(spec: TurnSpec) -> Column:
        def build_turn(item: Column) -> Column:
            role = (
                _extract_text(item, [spec.role_path])
                if spec.role_path
                else F.lit(spec.role)
            )
            normalized_role = F.coalesce(
                *(
                    F.when(role == alias, canonical)
                    for alias, canonical in layout.roles.items()
                ),
                role,
            )
            return F.struct(
                normalized_role.alias("role"),
                _extract_text(item, spec.texts).alias("text"),
            )

        turns = F.transform(
            _extract_values(record, spec.each) if spec.each else F.array(record),
            build_turn,
        )
        return F.filter(turns, lambda turn: turn.text != "") if spec.optional else turns

    return F.concat(*map(apply_spec, layout.turns))


def _extract_text(item: Column, paths: Sequence[str]) -> Column:
    """Join the non-empty scalar values at ``paths`` with paragraph breaks."""

    def scalar_to_string(value: Column) -> Column:
        is_nested = F.schema_of_variant(value).rlike("^(ARRAY|OBJECT)")
        text = F.try_variant_get(value, "$", "string")
        return F.when(~is_nested & (text != ""), text)

    return F.array_join(
        F.transform(
            F.concat(*(_extract_values(item, path) for path in paths)), scalar_to_string
        ),
        _PARAGRAPH_BREAK,
    )


def _extract_values(item: Column, path: str) -> Column:
    """Return an array of all values at ``path``, flattening any arrays along the path."""
    prefix, is_array, subpath = path.partition("[]")
    if not is_array:
        return F.array(F.try_variant_get(item, f"$.{prefix}", "variant"))
    items = F.coalesce(
        F.try_variant_get(item, f"$.{prefix}", "array<variant>"), F.array()
    )
    return (
        F.flatten(
            F.transform(
                items,
                lambda element: _extract_values(element, subpath.removeprefix(".")),
            )
        )
        if subpath
        else items
    )


def _field_paths(records: pa.Array) -> pa.Array:
    def collect_leaf_paths(value: object, path: str) -> set[str]:
        if isinstance(value, dict):
            return set().union(
                *(
                    collect_leaf_paths(child, f"{path}.{key}" if path else key)
                    for key, child in value.items()
                )
            )
        if isinstance(value, list):
            return set().union(
                *(collect_leaf_paths(child, f"{path}[]") for child in value)
            )
        return {path}

    def extract_paths(record: str | None) -> list[bytes] | None:
        try:
            return sorted(
                path.encode(errors="replace")
                for path in collect_leaf_paths(json.loads(record or ""), "")
            )
        except (ValueError, RecursionError):
            return None

    return pa.array(map(extract_paths, records.to_pylist()), pa.list_(pa.string()))
