"""Chat conversations as token sequences with a mask for the loss.

Every turn is encoded on its own and framed by reserved ids that no text can
produce: turn start, role end, turn end.  In the readable form the frame is
written as control strings, so those are escaped where a text contains them.
The model is trained on what the assistant says; its tokens are found by the
running sum of the turns' lengths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinledger.llm.byte_bpe import SPLIT_PATTERN, packed

TURN, SAYS, END = "<turn>", "<says>", "</turn>"
CONTROL = re.compile(r"\\|<(?=turn>|says>|/turn>)")
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """``text`` without control strings: a backslash stands before each of their ``<`` and before each backslash."""
    return CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def reserved_ids(ranks: dict[bytes, int]) -> dict[str, int]:
    """Ids of the control strings: the first ones after the vocabulary."""
    return {control: max(ranks.values()) + 1 + i for i, control in enumerate((TURN, SAYS, END))}


def format_conversations(turns: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``conv_id, position, token_ids, token_start, loss_start, loss_end``: one row per turn, ids packed.

    Rows of a conversation are taken by ``turn``, nulls first and ties by role
    and text; repeated rows are turns of their own.  Null roles and texts are
    empty.  The token positions count from the start of the conversation;
    ``loss_start`` equals ``loss_end`` where nothing is learned.  A
    conversation's sequence is its rows' ids by ``position``, so its length
    isn't limited by what fits in a row.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        own = reserved_ids(shared.value)
        for batch in batches:
            ids, heads, bodies = [], [], []
            for role, text in zip(batch["role"], batch["text"]):
                head = [own[TURN], *encoder.encode_ordinary(escape(role)), own[SAYS]]
                body = encoder.encode_ordinary(escape(text))
                ids.append(packed([*head, *body, own[END]]))
                heads.append(len(head))
                bodies.append(len(body) if role == LEARNED_ROLE else 0)
            yield batch.assign(token_ids=ids, head=heads, body=bodies)

    # Whole numbers travel as text: pandas would round them beside a null.
    as_text = [F.col(c).cast("string").alias(c) for c in ("conv_id", "turn")]
    filled = turns.select(*as_text, *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    encoded = filled.mapInPandas(
        encode, "conv_id string, turn string, role string, text string, token_ids binary, head bigint, body bigint"
    ).withColumns({c: F.col(c).cast("bigint") for c in ("conv_id", "turn")})
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.length("token_ids") / 4
    placed = encoded.select(
        "conv_id",
        F.row_number().over(order).cast("long").alias("position"),
        "token_ids",
        (F.sum(length).over(so_far) - length).cast("long").alias("token_start"),
        "head",
        "body",
    )
    start = F.col("token_start") + F.col("head")
    return placed.select("conv_id", "position", "token_ids", "token_start", start.alias("loss_start"), (start + F.col("body")).alias("loss_end"))


def read_back(formatted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per conversation what its tokens say: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    The digests cover role and text of every turn, each followed by a line
    break, and the learned text alone.  Rows are read in order and one at a
    time, so a long conversation needs no more memory than a short one.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(ranks)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token = {rank: data for data, rank in shared.value.items()}
        controls = reserved_ids(shared.value)
        token |= {number: control.encode() for control, number in controls.items()}
        decode = lambda ids: b"".join(map(token.__getitem__, ids.tolist())).decode()
        current, state = None, None

        def done() -> tuple:
            return (current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                conv_id = row.conv_id if isinstance(row.conv_id, str) else None
                if state is None or conv_id != current:
                    if state is not None:
                        rows.append(done())
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = np.frombuffer(row.token_ids, "<u4")
                says = int(np.flatnonzero(ids == controls[SAYS])[0])
                role, text = unescape(decode(ids[1:says])), unescape(decode(ids[says + 1 : -1]))
                learned = unescape(decode(ids[row.loss_start - row.token_start : row.loss_end - row.token_start]))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(decode(ids))
            yield pd.DataFrame(rows, columns=READ_BACK)
        if state is not None:
            yield pd.DataFrame([done()], columns=READ_BACK)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    ordered = ordered.withColumn("conv_id", F.col("conv_id").cast("string"))
    return ordered.mapInPandas(
        read, "conv_id string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    ).withColumn("conv_id", F.col("conv_id").cast("bigint"))


READ_BACK = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
