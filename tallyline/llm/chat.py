"""Format conversations as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged into one message::

    <|start|>user<|text|>Hello.<|more|>Anyone there?<|end|><|start|>assistant<|text|>Yes.<|end|>

An escape character is inserted into control strings in a text or role, so content cannot be mistaken for a
template marker and the turns can be parsed back losslessly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import sanitize_text

START = "<|start|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>"
# This template's marker prefix, plus the control strings of other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<SYS>", "</SYS>")
ESCAPE = "\N{SYMBOL FOR ESCAPE}"
TURNS_PER_PART = 1024


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to (conv_id, turn, role, text) rows, returning (conv_id, part, formatted, loss_spans).

    ``loss_spans`` lists the zero-based ``start`` and the ``length``, in characters, of each text from ``loss_roles``;
    markers are excluded from the loss mask. To avoid holding an unbounded conversation in one task, every
    ``turns_per_part`` turn numbers form a ``part``. Concatenating the parts in order gives the full conversation.
    Each part can be parsed independently, so same-role turns are not merged across parts.

    A null text or role is treated as empty. Turns with a null number come last, in a null part. Ties are broken
    by role and text, and duplicate rows are preserved. Rows with a null conv_id form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    turn_struct = F.struct(
        "turn", sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    chunked_df = turns.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        turn_struct.alias("entry"),
    )
    grouped_df = chunked_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("entry")).alias("turns")
    )
    fragments_df = grouped_df.select(
        "conv_id",
        "part",
        _build_fragments(F.col("turns"), loss_roles).alias("fragments"),
    )
    fragments = F.col("fragments")
    formatted = F.array_join(fragments.text, "").alias("formatted")
    return fragments_df.select(
        "conv_id", "part", formatted, _compute_loss_spans(fragments).alias("loss_spans")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) turns."""

    def parse_message(message: Column) -> Column:
        role = unescape(F.substring_index(message, TEXT, 1))
        texts = F.split(
            F.substring_index(F.substring_index(message, END, 1), TEXT, -1),
            _quote_regex(MORE),
        )
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, _quote_regex(START)), ""), parse_message
        )
    )


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator."""
    texts = F.transform(
        loss_spans, lambda span: unescape(formatted.substr(span.start + 1, span.length))
    )
    return F.array_join(texts, "")


def escape(text: Column) -> Column:
    """Double each escape character, and insert one after the first character of each control string."""
    for control in (ESCAPE, *CONTROL_STRINGS):
        text = F.replace(text, F.lit(control), F.lit(control[0] + ESCAPE + control[1:]))
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, f"{ESCAPE}(.)", "$1")


def _group_consecutive_turns(turns: Column) -> Column:
    """Group consecutive same-role turns into an array of (role, first, size) runs, where ``first`` is one-based."""

    def make_run(role: Column, first: Column, size: Column) -> Column:
        return F.struct(role.alias("role"), first.alias("first"), size.alias("size"))

    def add_turn(runs: Column, role: Column) -> Column:
        last = F.element_at(runs, -1)
        with_extended_run = F.array_append(
            F.slice(runs, 1, F.size(runs) - 1),
            make_run(role, last["first"], last["size"] + 1),
        )
        with_new_run = F.array_append(
            runs, make_run(role, last["first"] + last["size"], F.lit(1))
        )
        return F.when(last.role == role, with_extended_run).otherwise(with_new_run)

    initial_runs = F.array(make_run(turns[0].role, F.lit(1), F.lit(0))).cast(
        "array<struct<role:string,first:int,size:int>>"
    )
    return F.aggregate(turns.role, initial_runs, add_turn)


def _build_fragments(turns: Column, loss_roles: Sequence[str]) -> Column:
    """Build the formatted text as an array of (text, in_loss) fragments, alternating markers and content."""

    def make_fragment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def format_message(run: Column) -> Column:
        header = F.concat(F.lit(START), escape(run.role), F.lit(TEXT))

        def format_turn(turn: Column, position: Column) -> Column:
            marker = make_fragment(
                F.when(position == 0, header).otherwise(MORE), F.lit(False)
            )
            return F.array(
                marker,
                make_fragment(escape(turn.text), run.role.isin(list(loss_roles))),
            )

        body = F.flatten(
            F.transform(F.slice(turns, run["first"], run["size"]), format_turn)
        )
        return F.concat(body, F.array(make_fragment(F.lit(END), F.lit(False))))

    return F.flatten(F.transform(_group_consecutive_turns(turns), format_message))


def _compute_loss_spans(fragments: Column) -> Column:
    def add_fragment(state: Column, fragment: Column) -> Column:
        length = F.length(fragment.text)
        span = F.struct(state.position.alias("start"), length.alias("length"))
        spans = F.when(fragment.in_loss, F.array_append(state.spans, span)).otherwise(
            state.spans
        )
        return F.struct(
            (state.position + length).alias("position"), spans.alias("spans")
        )

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<position:int,spans:array<struct<start:int,length:int>>>"
    )
    return F.aggregate(
        fragments, initial_state, add_fragment, lambda state: state.spans
    )


def _quote_regex(marker: str) -> str:
    return rf"\Q{marker}\E"
