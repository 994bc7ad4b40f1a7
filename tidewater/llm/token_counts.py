"""Token counts per document without token ids.

The pre-tokens of a batch are reduced to (document, distinct pre-token, frequency) rows; the
number of pieces of each distinct pre-token is worked out once and kept by the worker
process; counts are the frequencies times those numbers, summed per document. All of it
happens where the text is read: the frequencies of all documents are about as large as
their texts, and none of them cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.frames import add_columns
from tidewater.llm.pretokens import piece_table


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", drop: Sequence[str] = ()) -> DataFrame:
    """Add ``n_tokens``, the number of ids that the tokenizer file gives for each text.

    No begin or end tokens, no truncation; special strings inside a text count as their one
    token, as the tokenizers library reads them by default. Null and empty texts have 0
    tokens. Repeated rows are counted each; an ``n_tokens`` column given is replaced.
    """

    def count(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        table = piece_table(tokenizer)
        total = np.zeros(batch.num_rows, np.int64)
        for owner, entries in table.slices(batch.column(text).to_pylist()):
            pairs, frequency = np.unique(owner << 32 | entries, return_counts=True)
            np.add.at(total, pairs >> 32, frequency * table.n_ids[pairs & 0xFFFFFFFF])
        return {"n_tokens": pa.array(total)}

    return add_columns(docs, "n_tokens long", count, drop)
