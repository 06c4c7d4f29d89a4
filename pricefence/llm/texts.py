"""Reading the text tables and walking Arrow batches of texts in bounded steps."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of text that one step holds as Python objects.
STEP_CHARS = 1 << 20

# A single space between two other characters: no tokenizer here joins across it.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once per row.

    The optimizer may put a column's definition in its place.  Inside a
    function that runs for each element of an array, that would compute it anew
    for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def safe_parts(text: str, size: int = STEP_CHARS) -> Iterator[str]:
    """`text` in parts of about `size` characters, cut only before a lone space.

    A text without such a space stays in one part.  Joined, the parts give the text.
    """
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def text_steps(texts: pa.Array, size: int = STEP_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Lists of (row, part) of about `size` characters each; NULL counts as empty.

    Rows come in order, every row has a part, and a long text has several.
    """
    step: list[tuple[int, str]] = []
    held = 0
    for row, value in enumerate(texts):
        for part in safe_parts(value.as_py() or "", size):
            step.append((row, part))
            held += len(part)
            if held >= size:
                yield step
                step, held = [], 0
    if step:
        yield step
