"""Token counts of whole texts, without moving token ids out of the workers."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .common import byte_slices

SPACE_MARK = "▁"


def _cut(text: str, size: int) -> list[str]:
    """Pieces of about ``size`` characters whose token counts add up to that of ``text``.

    A cut replaces one space that follows another character: the tokenizer puts such a space back in front of
    every text it gets, and none of its tokens reaches from a character over a space.
    """
    pieces, start = [], 0
    while len(text) - start > size:
        at = text.find(" ", start + size)
        while 0 < at < len(text) - 1 and text[at - 1] in (" ", SPACE_MARK):
            at = text.find(" ", at + 1)
        if not 0 < at < len(text) - 1:
            break
        pieces.append(text[start:at])
        start = at + 1
    return [*pieces, text[start:]]


def count_tokens(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                 token_limit: int = 4096, batch_bytes: int = 1 << 20, piece_chars: int = 1 << 14) -> DataFrame:
    """Count the tokens of each text with a sentencepiece model.

    Texts go to the encoder in batches of about ``batch_bytes``, so that a batch of short texts costs as much as
    one of long texts; a text over ``piece_chars`` is cut at safe places first.  Only lengths leave the worker.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``token_limit`` tokens).  A null text counts as empty: 0 bytes and 0 tokens.  Repeated rows are counted each
    for itself, other columns are ignored, and an empty table gives an empty result.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    id_type = docs.schema[id_col].dataType

    def run(batches):
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=model)
        tokens = (encoder.id_to_piece(i) for i in range(encoder.get_piece_size()))
        can_cut = not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", t) for t in tokens)
        for batch in byte_slices(batches, "text", batch_bytes):
            counts = [0] * batch.num_rows
            pieces, owners, held = [], [], 0

            def encode():
                for owner, ids in zip(owners, encoder.encode(pieces, num_threads=1)):
                    counts[owner] += len(ids)

            for row, text in enumerate(batch.column("text").to_pylist()):
                for piece in _cut(text, piece_chars) if can_cut and text else [text or ""]:
                    pieces.append(piece)
                    owners.append(row)
                    held += len(piece)
                    if held >= batch_bytes:
                        encode()
                        pieces, owners, held = [], [], 0
            encode()
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            n = pa.array(counts, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, n, pc.greater(n, token_limit)],
                                             [id_col, "n_bytes", "n_tokens", "over_limit"])

    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, schema)
