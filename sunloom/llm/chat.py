"""Formatting conversations for training, proven by a grammar round trip, in built-in expressions alone.

Every turn is rendered, parsed back and compared with its source. One that does not come back the same
is escaped more strictly and tried again. So harmless backslashes and angle brackets stay as they are,
while no text can forge or end a turn. The assembled text is then parsed and compared once more.
"""

import codecs
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    floor,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sunloom.llm.frames import null_to_empty
from sunloom.operators.ranking import add_running_totals

# A conversation is one row up to about this many characters; a longer one continues in further rows.
SEGMENT_CHARS = 500_000

_ESCAPE = "\\"
# Escape nothing; or the first character of each marker; or any character that starts or ends a marker.
_VERBATIM, _WHOLE_MARKERS, _MARKER_EDGES = _LEVELS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar ``(opening role role_end text closing separator)*``.

    A text holds neither ``opening`` nor ``closing``, and a role holds no ``role_end`` either. In both,
    a backslash, ``u`` and a hex code point may stand for a backslash or a marker's first or last character.
    """

    opening: str = "### "
    role_end: str = ": "
    closing: str = "</turn>"
    separator: str = "\n"

    def __post_init__(self):
        if not all(self._role_markers) or set(self._edges) & set(
            f"{_ESCAPE}u{string.digits}abcdef"
        ):
            raise ValueError(
                "markers must not be empty, nor start or end with a character of the escape codes"
            )

    def render(self, role: Column, text: Column, level: int) -> Column:
        """One turn at a level of escaping, as the ``head`` up to its text and the ``body`` that is its text."""
        head = concat(
            lit(self.opening),
            self._escape(role, self._role_markers, level),
            lit(self.role_end),
        )
        return struct(
            head.alias("head"),
            self._escape(text, self._text_markers, level).alias("body"),
        )

    def whole(self, rendered: Column) -> Column:
        """The full text of a rendered turn."""
        return concat(
            rendered["head"], rendered["body"], lit(self.closing + self.separator)
        )

    def parse(self, formatted: Column) -> Column:
        """The (``role``, ``text``) of each turn, unescaped; null for a string outside the grammar.

        The patterns never give characters back, so they take linear time and constant stack.
        """
        role, text = (
            _pattern_excluding(markers)
            for markers in (self._role_markers, self._text_markers)
        )
        turn = f"{_regex_escape(self.opening)}({role}){_regex_escape(self.role_end)}({text}){_regex_escape(self.closing + self.separator)}"
        roles, texts = (
            regexp_extract_all(formatted, lit(rf"(?s)\G{turn}"), group)
            for group in (1, 2)
        )
        turns = zip_with(
            roles, texts, lambda a, b: _turn_struct(self.unescape(a), self.unescape(b))
        )
        return when(formatted.rlike(rf"(?s)\A(?:{turn})*+\z"), turns)

    def unescape(self, content: Column) -> Column:
        """A role or a text as it was before escaping."""
        for char in (*self._edges, _ESCAPE):
            content = replace(content, lit(_unicode_escape(char)), lit(char))
        return content

    def _escape(self, content: Column, markers: Sequence[str], level: int) -> Column:
        conflicts = {
            _VERBATIM: (),
            _WHOLE_MARKERS: (_ESCAPE, *markers),
            _MARKER_EDGES: (_ESCAPE, *self._edges),
        }
        for conflict in conflicts[level]:
            content = replace(
                content, lit(conflict), lit(_unicode_escape(conflict[0]) + conflict[1:])
            )
        return content

    @property
    def _text_markers(self) -> tuple[str, ...]:
        return self.opening, self.closing

    @property
    def _role_markers(self) -> tuple[str, ...]:
        return self.opening, self.closing, self.role_end

    @property
    def _edges(self) -> list[str]:
        return sorted({marker[end] for marker in self._role_markers for end in (0, -1)})


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``) as training texts with a loss mask.

    A row has ``conv_id``, ``segment``, the ``formatted`` text, ``loss_spans`` over the texts of
    ``trained_roles`` (code points from 0, end excluded) and ``n_escaped``, the turns that needed
    escaping. The turns that start within the same ``segment_chars`` characters form a segment, so
    even a conversation that holds much of the table is spread over many tasks. No turn is ever cut.

    A null role or text is empty. Turns without a number come last, ties go by role and then text, and
    a repeated row is a repeated turn. Rows without a ``conv_id`` form one conversation. Other columns
    are ignored.
    """
    source = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    role = col("role")
    text = col("text")
    rendered = col("rendered")
    pieces = source.withColumn(
        "rendered", _render_round_trip_safe(template, role, text)
    ).select(
        "conv_id",
        struct(col("turn").isNull().alias("is_last"), "turn", "role", "rendered").alias(
            "place"
        ),
        length(template.whole(rendered)).alias("n_chars"),
        xxhash64(role, text).alias("digest"),
        (rendered != template.render(role, text, _VERBATIM)).alias("is_escaped"),
    )
    start = col("running") - col("n_chars")
    piece = struct(start.alias("start"), "place.rendered", "place.role", "digest")
    segments = (
        add_running_totals(pieces, ["conv_id"], "place", "n_chars")
        .groupBy("conv_id", floor(start / segment_chars).alias("segment"))
        .agg(
            sort_array(collect_list(piece)).alias("pieces"),
            count_if("is_escaped").alias("n_escaped"),
        )
        .withColumn(
            "formatted", array_join(transform("pieces.rendered", template.whole), "")
        )
    )

    def loss_span(turn: Column) -> Column:
        begin = turn.start - col("pieces")[0].start + length(turn.rendered["head"])
        return struct(
            begin.alias("start"), (begin + length(turn.rendered.body)).alias("end")
        )

    recovered = transform(
        template.parse(col("formatted")), lambda turn: xxhash64(turn.role, turn.text)
    )
    verified = when(recovered == col("pieces.digest"), col("formatted")).otherwise(
        _raise_ambiguous_template(template)
    )
    trained = F.filter("pieces", lambda turn: turn.role.isin(list(trained_roles)))
    loss_spans = transform(trained, loss_span).alias("loss_spans")
    return segments.select(
        "conv_id", "segment", verified.alias("formatted"), loss_spans, "n_escaped"
    )


def extract_masked_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All that lies under a loss mask, unescaped and joined with nothing between.

    In UTF-8 every span would be counted out from the start. So the text is encoded once at a fixed width.
    """

    def cut(encoded: Column, span: Column) -> Column:
        piece = substring(encoded, 4 * span.start + 1, 4 * (span.end - span.start))
        return decode(concat(lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

    once = array(encode(formatted, "UTF-32"))
    texts = transform(
        once, lambda encoded: transform(loss_spans, lambda span: cut(encoded, span))
    )[0]
    return array_join(transform(texts, template.unescape), "")


def _render_round_trip_safe(
    template: ChatTemplate, role: Column, text: Column
) -> Column:
    """The least escaped rendering that parses back to this very turn. Later ones are tried only if needed."""
    attempts = (template.render(role, text, level) for level in _LEVELS)
    expected = array(_turn_struct(role, text))
    faithful = (
        when(template.parse(template.whole(attempt)) == expected, attempt)
        for attempt in attempts
    )
    return coalesce(*faithful, _raise_ambiguous_template(template))


def _raise_ambiguous_template(template: ChatTemplate) -> Column:
    return raise_error(
        lit(
            f"no escaping makes a turn parse back, as the markers of {template} overlap"
        )
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _unicode_escape(char: str) -> str:
    return f"{_ESCAPE}u{ord(char):04x}"


def _regex_escape(literal: str) -> str:
    return "".join(rf"\x{{{ord(char):x}}}" for char in literal)


def _pattern_excluding(markers: Sequence[str]) -> str:
    """A pattern for the longest stretch in which none of the markers starts."""
    firsts = _regex_escape("".join(marker[0] for marker in markers))
    return f"(?:[^{firsts}]++|(?!{'|'.join(map(_regex_escape, markers))}).)*+"
