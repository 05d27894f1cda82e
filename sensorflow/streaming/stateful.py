"""CSV upload lines that arrive in any order, with per-file state in Spark's state store.

A line can be read only once its file's header and first data line are known. State per file holds the header, the
first data line seen so far, and the lines waiting for the file's shape to be settled. The Python function only does
this bookkeeping; all parsing stays in Spark expressions before and after.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SHAPED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("header_text", T.StringType()),
        T.StructField("first_width", T.IntegerType()),
    ]
)
_SHAPE_STATE = T.StructType(
    [
        T.StructField("header_text", T.StringType()),
        T.StructField("first_no", T.IntegerType()),
        T.StructField("first_width", T.IntegerType()),
        T.StructField("settled", T.BooleanType()),
        T.StructField("pending_no", T.ArrayType(T.IntegerType())),
        T.StructField("pending_text", T.ArrayType(T.StringType())),
        T.StructField("empty_nos", T.ArrayType(T.IntegerType())),
    ]
)


def resolve_upload_shapes(cleaned: DataFrame) -> DataFrame:
    """Data lines with their file's header text and first data line width, once known.

    ``cleaned`` holds file_id, line_no, text (CR and BOM already removed) and
    ``width`` (cell count). A file's shape is settled when its header has
    arrived and its first non-empty data line is known: every line between the
    header and it has arrived and is empty. Until then data lines wait in state.
    """

    def settle(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (file_id,) = key
        pdf = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            (header, first_no, first_width, settled, p_no, p_text, empty_nos) = state.get
            p_no, p_text, empty_nos = list(p_no or []), list(p_text or []), set(empty_nos or [])
        else:
            header, first_no, first_width, settled = None, None, None, False
            p_no, p_text, empty_nos = [], [], set()
        out = []
        for no, text, width in zip(pdf["line_no"], pdf["text"], pdf["width"]):
            no = int(no)
            if no == 1:
                header = text
                continue
            if text == "":
                empty_nos.add(no)
                continue
            if settled:
                out.append((no, text))
                continue
            p_no.append(no)
            p_text.append(text)
            if first_no is None or no < first_no:
                first_no, first_width = no, int(width)
        if not settled and header is not None and first_no is not None:
            if all(n in empty_nos for n in range(2, first_no)):
                settled = True
                out.extend(zip(p_no, p_text))
                p_no, p_text = [], []
        state.update(
            (header, first_no, first_width, settled, p_no, p_text,
             [] if settled else sorted(n for n in empty_nos if first_no is None or n < first_no))
        )
        if out:
            yield pd.DataFrame(
                {
                    "file_id": [file_id] * len(out),
                    "line_no": [n for n, _ in out],
                    "text": [t for _, t in out],
                    "header_text": [header] * len(out),
                    "first_width": [first_width] * len(out),
                }
            )

    return cleaned.groupBy("file_id").applyInPandasWithState(
        settle, SHAPED_SCHEMA, _SHAPE_STATE, "append", GroupStateTimeout.NoTimeout
    )
