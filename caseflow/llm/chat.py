"""Format canonical chat turns as training text with a loss mask, and parse that text back into turns.

Conversations are split at record boundaries into parts of bounded size to handle skew: even a conversation with
a third of all turns is distributed across many tasks. A typical conversation fits in a single part.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tasks import Batches, map_partitions
from caseflow.operators.ordering import SplitWindow, sum_before

PART_CHARS = 256 * 1024
LOSS_ROLE = "assistant"

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing markers for each role, plus three that delimit the name and text of any other role.

    Each marker is a single bracketed word, so markers cannot overlap or form across a text boundary. Markers inside
    the text are escaped with a backslash after the opening bracket, and backslashes are doubled, so content can
    never be parsed as a marker.
    """

    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self) -> None:
        start_markers = {
            self.other_role[0],
            *(start_marker for start_marker, _ in self.marks.values()),
        }
        is_bracketed = all(
            re.fullmatch(r"[\[<][^\[\]<>\\]+[\]>]", marker)
            for marker in self._all_marks
        )
        if not is_bracketed or len(start_markers) <= len(self.marks):
            raise ValueError(
                "Each mark must be one word in square or angle brackets, and open at most one role."
            )

    def render(self, turn: Column) -> Column:
        """Render a turn as a struct of its ``role``, escaped ``body``, ``head`` (prefix) and ``tail`` (suffix)."""
        role_start, text_start, text_end = self.other_role
        prefixes, suffixes = (
            [
                F.when(turn.role == role, markers[i])
                for role, markers in self.marks.items()
            ]
            for i in (0, 1)
        )
        fallback_prefix = F.concat(
            F.lit(role_start), self._escape(turn.role), F.lit(text_start)
        )
        return F.struct(
            turn.role.alias("role"),
            self._escape(turn.text).alias("body"),
            F.coalesce(*prefixes, fallback_prefix).alias("head"),
            F.coalesce(*suffixes, F.lit(text_end)).alias("tail"),
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn."""
        roles_by_marker = {
            start_marker: role for role, (start_marker, _) in self.marks.items()
        }
        tokens = iter(re.split(f"({self._any_mark})", formatted)[1:])
        segments = zip(tokens, tokens)
        for marker, text in segments:
            role, text = (
                (roles_by_marker[marker], text)
                if marker in roles_by_marker
                else (unescape(text), next(segments)[1])
            )
            yield role, unescape(text)
            next(segments)

    @cached_property
    def _all_marks(self) -> list[str]:
        return [*self.other_role, *chain.from_iterable(self.marks.values())]

    @cached_property
    def _any_mark(self) -> str:
        return "|".join(map(re.escape, self._all_marks))

    def _escape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"(?=[\[<\\])(?=\\|{self._any_mark}).", r"$0\\")


def unescape(text: str) -> str:
    """Remove backslash escapes to restore the original text."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Apply a chat template to ``(conv_id, position, turns)``, returning ``(conv_id, part, formatted, loss_spans)``.

    Concatenating a conversation's parts in ascending order gives its full text. Loss spans are code point offsets
    within a part and cover only assistant text. Records are sorted by position, nulls last, with ties broken by
    role and text; they are not deduplicated. Records without turns are dropped, and records with a null
    ``conv_id`` form a single conversation.
    """
    rendered_df = records_df.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("position").isNull(), "position").alias("place"),
        F.transform(F.coalesce("turns", F.array()), template.render).alias("turns"),
    )
    n_chars = F.aggregate(
        "turns",
        F.lit(0).cast("long"),
        lambda acc, turn: acc + F.length(_render_turn(turn)),
    )
    offsets_df = (
        SplitWindow.of(rendered_df, ["conv_id"], ["place", "turns"])
        .scan(offset=sum_before(n_chars))
        .rows
    )
    sorted_turns = F.flatten(
        F.sort_array(F.collect_list(F.struct("offset", "turns")))["turns"]
    )
    parts_df = offsets_df.groupBy(
        "conv_id", F.floor(F.col("offset") / part_chars).alias("part")
    ).agg(sorted_turns.alias("turns"))
    formatted = F.array_join(F.transform("turns", _render_turn), "")
    return parts_df.where(F.size("turns") > 0).select(
        "conv_id",
        "part",
        formatted.alias("formatted"),
        _loss_spans("turns").alias("loss_spans"),
    )


def digest_chats(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute digests of their turns and of the text in their loss spans.

    Hashing is order-dependent, so each conversation's parts are streamed through a single task in batches.
    """
    partitioned_df = parts_df.select(
        "conv_id", "part", "formatted", "loss_spans"
    ).repartition("conv_id")
    return map_partitions(
        partitioned_df.sortWithinPartitions("conv_id", "part"),
        partial(_digest_batches, template),
        _DIGEST_SCHEMA,
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(turn["head"], turn["body"], turn["tail"])


def _loss_spans(turns_col: str) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == LOSS_ROLE, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + F.length(turn["tail"])).alias("chars"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(0).alias("chars"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(turns_col, initial, accumulate_spans)["spans"]


def _digest_batches(template: ChatTemplate, batches: Batches) -> Batches:
    parts = chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = (
        (conv_id, *_digest_conversation(conv_parts, template))
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"])
    )
    while batch_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        conv_ids, *digest_columns = zip(*batch_rows)
        column_names = [column.split()[0] for column in _DIGEST_SCHEMA.split(",")]
        yield pa.record_batch(
            [pa.array(conv_ids, pa.int64()), *map(pa.array, digest_columns)],
            column_names,
        )


def _digest_conversation(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
