"""Conversations as single training texts, with typed content parts and a mask over the assistant's words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}


def escape_text(text: Column) -> Column:
    """Break up every control string: a backslash goes behind each ``<`` that ``|`` or a backslash could follow."""
    return F.regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape_text(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def escape_role(role: Column) -> Column:
    for char, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for char, code in (("\n", "%0A"), ("<", "%3C"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def text_part(text: Column) -> Column:
    """A message that is plain text, as an array of one content part."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            text.cast("string").alias("text"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("double").alias("units"),
        )
    )


def visit_parts(parts: Column, on_text, on_attachment) -> Column:
    """Apply one function to each text part and another to each attachment, in order."""
    return F.transform(F.coalesce(parts, F.array()), lambda p: F.when(p["kind"] == "text", on_text(p)).otherwise(on_attachment(p)))


def render_parts(parts: Column) -> Column:
    """One text of all parts: escaped words, and a placeholder such as ``<|image|>`` for each attachment."""
    shown = visit_parts(
        parts,
        lambda p: escape_text(F.coalesce(p["text"], F.lit(""))),
        lambda p: F.concat(F.lit("<|"), escape_role(F.coalesce(p["kind"], F.lit("unknown"))), F.lit("|>")),
    )
    return F.array_join(shown, "")


def list_attachments(parts: Column) -> Column:
    """Kind, reference and expanded token count of each attachment, in placeholder order."""
    rate = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    others = F.filter(F.coalesce(parts, F.array()), lambda p: ~p["kind"].eqNullSafe("text"))
    return F.transform(
        others,
        lambda p: F.struct(
            p["kind"].alias("kind"),
            p["ref"].alias("ref"),
            F.ceil(F.coalesce(p["units"], F.lit(1.0)) * F.coalesce(F.try_element_at(rate, F.coalesce(p["kind"], F.lit(""))), F.lit(1))).alias("tokens"),
        ),
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages(conv_id, turn, role, parts)``.

    ``parts`` is an array of ``(kind, text, ref, units)``. Returns ``conv_id``;
    ``formatted``, the whole conversation with marked turns; ``loss_spans``,
    the start and length (code points) of each assistant message in it; and
    ``attachments``, one entry for each placeholder in order.

    Messages follow their turn, and those of one turn their role and content;
    repeated messages stay. A null role or text counts as empty, messages
    with a null id form one conversation, and other columns are ignored.
    Control strings inside a text are escaped, so only the template's own can
    be read as such; ``read_turns`` and ``read_loss_texts`` undo it.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    head = F.concat(F.lit(TURN_START), escape_role(role), F.lit("\n"))
    own = messages.select(
        "conv_id",
        "turn",
        role.alias("role"),
        head.alias("head"),
        render_parts(F.col("parts")).alias("body"),
        list_attachments(F.col("parts")).alias("attachments"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    piece = F.concat("head", "body", F.lit(TURN_END))
    upto = F.sum(F.length(piece)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = own.select(
        "conv_id",
        F.struct(
            F.row_number().over(order).alias("number"),
            piece.alias("piece"),
            (upto - F.length("body") - len(TURN_END)).alias("start"),
            F.length("body").alias("length"),
            (F.col("role") == "assistant").alias("learned"),
            "attachments",
        ).alias("message"),
    )
    joined = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    learned = F.filter("messages", lambda m: m["learned"])
    return joined.select(
        "conv_id",
        F.array_join(F.col("messages.piece"), "").alias("formatted"),
        F.transform(learned, lambda m: F.struct(m["start"].alias("start"), m["length"].alias("length"))).alias("loss_spans"),
        F.flatten(F.col("messages.attachments")).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """Array of ``(role, text)`` read back from a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape_role(F.substring_index(F.substr(p, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
            unescape_text(F.substr(p, F.instr(p, "\n") + 1)).alias("text"),
        ),
    )


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """Array of the texts under the loss mask, unescaped."""
    return F.transform(spans, lambda s: unescape_text(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations(conv_id, turn, role, text)`` and check each by what its output reads back as.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_sha256`` and ``loss_chars`` all text under the loss mask.
    """
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    made = format_conversations(messages).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss_text"),
        F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "attachment_tokens",
    )
