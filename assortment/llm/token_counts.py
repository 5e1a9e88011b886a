"""Token counts of whole texts under a public tokenizer file.

Texts go to the tokenizer in batches of about equal bytes, and only the number of tokens comes back.
A long text is cut before it is encoded, at a space where no token can span the cut, so the counts of
its pieces add up to the count of the whole text and no batch grows with a single text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assortment.llm.shingles import text_buffers

#: Texts longer than a piece are cut; a batch is closed once it holds this many bytes.
PIECE_BYTES, BATCH_BYTES = 1 << 16, 1 << 20

#: A space after another character and before an ASCII letter or digit.
_CUT = re.compile(rb"(?<=[^ ]) (?=[0-9A-Za-z])")


@lru_cache(maxsize=2)
def _counter(name: str, content: bytes) -> tuple[Callable[[list[bytes]], list[int]], int | None]:
    """A function that counts the tokens of texts, and how many bytes a cut at a space leaves out.

    The second is None if the tokenizer does not allow such cuts.
    """
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
        # The mark of a space only begins pieces, and each text gets one in front: it stands for the space cut out.
        free = all("▁" not in piece.lstrip("▁") for piece in pieces) and model.encode("a b") == model.encode("a") + model.encode("b")
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], 1 if free else None
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    split = json.loads(content).get("pre_tokenizer") or {}
    # Byte-level splitting puts a space with the word after it.
    cut = 0 if split.get("type") == "ByteLevel" and not split.get("add_prefix_space") else None

    def count(texts: list[bytes]) -> list[int]:
        return [len(x.ids) for x in tokenizer.encode_batch([t.decode(errors="replace") for t in texts], add_special_tokens=False)]

    return count, cut


def safe_pieces(text: bytes, left_out: int | None, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """`text` cut about every `size` bytes, at spaces that no token spans; `left_out` bytes vanish at each cut."""
    begin = 0
    while left_out is not None and len(text) - begin > size and (cut := _CUT.search(text, begin + size)):
        yield text[begin : cut.start()]
        begin = cut.start() + left_out
    yield text[begin:]


def _counts(name: str, content: bytes, batch_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, left_out = _counter(name, content)
        for batch in batches:
            data, at = text_buffers(batch.column(1))
            tokens = np.zeros(batch.num_rows, np.int64)
            pieces, rows, size = [], [], 0
            for row in range(batch.num_rows):
                for piece in safe_pieces(data[at[row] : at[row + 1]].tobytes(), left_out):
                    pieces.append(piece)
                    rows.append(row)
                    size += len(piece)
                    if size >= batch_bytes:
                        np.add.at(tokens, rows, count(pieces))
                        pieces, rows, size = [], [], 0
            if pieces:
                np.add.at(tokens, rows, count(pieces))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(at), pa.int64()), pa.array(tokens)], ["id", "n_bytes", "n_tokens"])

    return run


def token_counts(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", limit: int = 4096) -> DataFrame:
    """`key`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) for each row.

    `tokenizer` is a SentencePiece `.model` or a `tokenizers` `.json` file; tasks get its content, so only
    the calling process reads it. No begin, end or other special token is added and nothing is truncated.
    A null text counts as empty. Rows with equal keys each keep their row; other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    run = _counts(Path(tokenizer).name, Path(tokenizer).read_bytes(), BATCH_BYTES)
    counted = rows.mapInArrow(run, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
