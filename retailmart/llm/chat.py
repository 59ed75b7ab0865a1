"""Format conversations of typed content parts as training text.

A turn becomes ``<|im_start|>ROLE\\nCONTENT<|im_end|>\\n``. A visitor processes the turn's parts in
order. Text is written inline. An image, audio clip or document becomes a placeholder such as
``<|image|>``, plus a record of its URI and the number of tokens the placeholder expands to.

Text is escaped to prevent special-token injection: wherever ``<`` and ``|`` are separated by zero
or more backslashes, one more is inserted, and parsing removes it. Roles are percent-encoded.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from retailmart.llm.arrays import Batches
from retailmart.llm.workspace import stored

Record = dict[str, Any]

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_MARKER_LIKE = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")
_RECORD_BATCH_SIZE = 64
_FORMATTED_SCHEMA = """
    conv_id long, section long, piece int, n_turns long, formatted string,
    loss_spans array<struct<start: long, stop: long>>,
    attachments array<struct<kind: string, uri: string, offset: long, tokens: long>>,
    attachment_tokens long, ordinary boolean"""
_AUDIT_INPUT_SCHEMA = """
    section long, piece int, formatted string, loss_spans array<struct<start: long, stop: long>>"""
_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


@dataclass(frozen=True)
class ChatTemplate:
    """Roles included in the loss, and attachment token costs (at least one token each)."""

    learnt_roles: frozenset[str] = frozenset({"assistant"})
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no ``<|``. Reversed by ``unescape``."""
    return _MARKER_LIKE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, content) pair per turn, leaving placeholders intact."""
    return [
        (unquote(role), unescape(content)) for role, content in _TURN.findall(formatted)
    ]


class _Flattener:
    """Visitor that accumulates the text, loss mask and attachments of consecutive turns."""

    def __init__(self, template: ChatTemplate) -> None:
        self._template = template
        self._texts: list[str] = []
        self._loss_spans: list[Record] = []
        self._attachments: list[Record] = []
        self._unwritten: list[str] = []
        self._learning = False
        self.turns = 0
        self.length = 0

    def visit_turn(self, role: str, parts: Iterable[Record | None]) -> None:
        visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
        }
        self._learning = role in self._template.learnt_roles
        self._write(f"{TURN_START}{quote(role)}\n")
        for part in filter(None, parts):
            visitors.get(part.get("kind") or "text", self.visit_document)(part)
        self._end_text()
        self._write(f"{TURN_END}\n")
        self.turns += 1

    def visit_text(self, part: Record) -> None:
        # Adjacent text parts are escaped together, since a special token could span them.
        self._unwritten.append(part.get("text") or "")

    def visit_image(self, part: Record) -> None:
        patch_counts = (
            _amount_or_zero(part, dim) / self._template.patch_pixels
            for dim in ("width", "height")
        )
        self._attach("image", part, math.prod(map(math.ceil, patch_counts)))

    def visit_audio(self, part: Record) -> None:
        self._attach(
            "audio",
            part,
            _amount_or_zero(part, "seconds") * self._template.tokens_per_second,
        )

    def visit_document(self, part: Record) -> None:
        self._attach(
            "document",
            part,
            _amount_or_zero(part, "pages") * self._template.tokens_per_page,
        )

    def result(self) -> Record:
        return {
            "n_turns": self.turns,
            "formatted": "".join(self._texts),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "attachment_tokens": sum(
                attachment["tokens"] for attachment in self._attachments
            ),
        }

    def _attach(self, kind: str, part: Record, num_tokens: float) -> None:
        self._end_text()
        metadata = {"offset": self.length, "tokens": max(math.ceil(num_tokens), 1)}
        self._attachments.append({"kind": kind, "uri": part.get("uri"), **metadata})
        self._write(f"<|{kind}|>")

    def _end_text(self) -> None:
        start = self.length
        text = escape("".join(self._unwritten))
        self._unwritten.clear()
        self._write(text)
        if text and self._learning:
            self._loss_spans.append({"start": start, "stop": self.length})

    def _write(self, text: str) -> None:
        self._texts.append(text)
        self.length += len(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 1024,
    piece_chars: int = 500_000,
) -> DataFrame:
    """Return each conversation's ``formatted`` text, ``loss_spans`` and ``attachments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and either ``text`` or ``parts``: an array of
    structs with a ``kind`` and any of ``text``, ``uri``, ``width``, ``height``, ``seconds`` and
    ``pages``. Spans and offsets count code points of ``formatted``; ``stop`` is exclusive.

    A large conversation is split into rows, to be read in ``section`` and ``piece`` order. Each
    range of ``section_turns`` turn numbers is formatted independently, and a piece ends after the
    turn that brings it to ``piece_chars``. Turns are never split. A conversation below both limits
    has a single row and is flagged ``ordinary``.

    Turns are sorted by number, nulls last, with ties broken by role and content. Duplicate rows are
    kept. A null role or text is treated as empty, a null kind as text, an unknown kind as a
    document and a missing size as 0. Null parts are skipped. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored; empty input gives empty output.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    sectioned = turns.select(
        F.col("conv_id").cast("long"),
        F.call_function("div", turn_number, F.lit(section_turns)).alias("section"),
        turn_number.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        _turn_parts(turns).alias("parts"),
    )
    # A sentinel row with a null turn sorts first in section 0 and signals that other sections exist.
    sentinels = (
        sectioned.where("section <> 0")
        .selectExpr("conv_id", "0L AS section")
        .distinct()
    )
    sorted_turns = (
        sectioned.unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "parts")
    )

    def format_partition(rows: Iterator[Record]) -> Iterator[Record]:
        for (conv_id, section), group in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            first = next(group)
            has_sentinel = first["turn"] is None
            turn_rows = group if has_sentinel else chain([first], group)
            is_ordinary = section == 0 and not has_sentinel
            for piece, result in enumerate(
                _format_pieces(turn_rows, template, piece_chars)
            ):
                is_ordinary = is_ordinary and len(result["formatted"]) < piece_chars
                piece_key = {"conv_id": conv_id, "section": section, "piece": piece}
                yield {**piece_key, **result, "ordinary": is_ordinary}

    return _map_records(sorted_turns, format_partition, _FORMATTED_SCHEMA)


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return one row of counts and SHA-256 digests for each.

    ``turns_sha256`` covers every turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. Conversations flagged
    ``ordinary`` need no shuffle. A digest must be computed sequentially, so the pieces of any other
    conversation stream through one task, which holds only a few in memory at a time.
    """

    def digest_ordinary(rows: Iterator[Record]) -> Iterator[Record]:
        for row in rows:
            yield (
                {"conv_id": row["conv_id"], **_compute_digests([row])}
                if row["ordinary"]
                else row
            )

    def digest_pieces(rows: Iterator[Record]) -> Iterator[Record]:
        for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
            yield {"conv_id": conv_id, **_compute_digests(pieces)}

    key_cols = ["conv_id", "section", "piece"]
    content_cols = ["formatted", "loss_spans"]
    audit_input = formatted.select(*key_cols, *content_cols, "ordinary")
    first_pass = stored(
        _map_records(
            audit_input, digest_ordinary, f"{_DIGEST_SCHEMA}, {_AUDIT_INPUT_SCHEMA}"
        )
    )
    is_pending = F.col("formatted").isNotNull()
    pending = (
        first_pass.where(is_pending)
        .select(*key_cols, *content_cols)
        .repartition("conv_id")
    )
    second_pass = _map_records(
        pending.sortWithinPartitions(*key_cols), digest_pieces, _DIGEST_SCHEMA
    )
    return (
        first_pass.where(~is_pending)
        .select(*second_pass.columns)
        .unionByName(second_pass)
    )


def _turn_parts(turns: DataFrame) -> Column:
    parts_type = turns.schema["parts"].dataType if "parts" in turns.columns else None
    if isinstance(parts_type, ArrayType) and isinstance(
        parts_type.elementType, StructType
    ):
        return F.col("parts")
    return F.array(
        F.struct(F.lit("text").alias("kind"), F.make_valid_utf8("text").alias("text"))
    )


def _amount_or_zero(part: Record, field: str) -> float:
    amount = float(part.get(field) or 0)
    return amount if 0 < amount < math.inf else 0


def _format_pieces(
    turns: Iterable[Record], template: ChatTemplate, piece_chars: int
) -> Iterator[Record]:
    flattener = _Flattener(template)
    for turn in turns:
        flattener.visit_turn(turn["role"], turn["parts"] or ())
        if flattener.length >= piece_chars:
            yield flattener.result()
            flattener = _Flattener(template)
    if flattener.turns:
        yield flattener.result()


def _compute_digests(pieces: Iterable[Record]) -> Record:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for piece in pieces:
        formatted = piece["formatted"]
        counts["formatted_chars"] += len(formatted)
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in piece["loss_spans"]:
            text = unescape(formatted[span["start"] : span["stop"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_records(
    df: DataFrame,
    transform: Callable[[Iterator[Record]], Iterator[Record]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform``, converting a few rows to Python at a time."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Batches) -> Iterator[Record]:
        for batch in batches:
            for start in range(0, len(batch), _RECORD_BATCH_SIZE):
                yield from batch.slice(start, _RECORD_BATCH_SIZE).to_pylist()

    def map_partition(batches: Batches) -> Batches:
        results = enumerate(transform(iter_records(batches)))
        for _, chunk in groupby(
            results, lambda result: result[0] // _RECORD_BATCH_SIZE
        ):
            yield pa.RecordBatch.from_pylist(
                [record for _, record in chunk], arrow_schema
            )

    return df.mapInArrow(map_partition, schema)
