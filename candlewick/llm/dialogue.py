"""Training dialogues from conversations of several parties, one for each speaker's perspective.

In a participant's rendering their own turns are the assistant's and are trained on; everyone
else is a user with a name, and system turns stay what they are. A rendering is returned turn by
turn with each turn's place in the whole, so that no conversation has to fit a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns whose lengths are summed together, so that a very long conversation is spread over tasks.
STRETCH = 10_000


def rotate_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", system: str = "system"
) -> DataFrame:
    """(conversation, perspective, turn, role, name, rendered, start, stop, trained): a row for each
    participant and turn.

    ``rendered`` is the turn as text; ``start`` and ``stop`` count code points in the participant's
    whole dialogue, whose turns follow one another by number, speaker and text. A null speaker is an
    unnamed user who has no perspective of their own, a null text an empty one, and a null turn comes
    first. Repeated rows count once. Turns without a conversation, and those of conversations in
    which only the system speaks, have no perspective and so no row.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), F.col(speaker).alias("speaker"), F.col(text).alias("text")
    ).distinct()
    voices = rows.where(F.col("speaker") != system).select("conversation", F.col("speaker").alias("perspective")).distinct()
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = F.when(own, "assistant").when(F.col("speaker") == system, "system").otherwise("user")
    seen = rows.join(voices, "conversation").withColumn("role", role).withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
    head = F.concat(F.lit("<|"), F.col("role"), F.coalesce(F.concat(F.lit(" name="), F.col("name")), F.lit("")), F.lit("|>\n"))
    seen = seen.withColumn("rendered", F.concat(head, F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n")))
    seen = seen.withColumn("stretch", F.floor(F.coalesce("turn", F.lit(0)) / STRETCH))

    dialogue = ["conversation", "perspective"]
    sizes = seen.groupBy(*dialogue, "stretch").agg(F.sum(F.length("rendered")).alias("size"))
    earlier = F.sum("size").over(Window.partitionBy(*dialogue).orderBy("stretch")) - F.col("size")
    sizes = sizes.select(*dialogue, "stretch", earlier.alias("before"))
    inside = Window.partitionBy(*dialogue, "stretch").orderBy("turn", "speaker", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = seen.withColumn("stop", F.sum(F.length("rendered")).over(inside)).join(sizes, [*dialogue, "stretch"])
    stop = F.col("stop") + F.col("before")
    return placed.select(
        F.col("conversation").alias(conversation),
        "perspective",
        F.col("turn").alias(turn),
        "role",
        "name",
        "rendered",
        (stop - F.length("rendered")).alias("start"),
        stop.alias("stop"),
        own.alias("trained"),
    )
