"""Run a per-text function over one column, Arrow batch by Arrow batch."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

GROUP_CHARACTERS = 500_000


def append_results(
    df: DataFrame,
    column: str,
    make: Callable[[], Callable[[list[str]], list[tuple]]],
    fields: list[StructField],
    group_characters: int = GROUP_CHARACTERS,
) -> DataFrame:
    """Append ``fields`` to every row, computed from the text in ``column``.

    ``make`` runs once per task and returns the function, which gets a list of
    texts and returns one tuple for each; a null text counts as empty.  All
    other columns pass through unchanged, except that a column named like a
    new field is replaced.  Texts are handed over, and results leave the task,
    in groups of about ``group_characters``, so long texts do not pile up.
    """
    names = [f.name for f in fields]
    source = "_source_text" if column in names else column
    kept = df.select([df[c].alias(source) if c == column else df[c] for c in df.columns if c == column or c not in names])
    schema = StructType([f for f in kept.schema.fields if f.name != "_source_text"] + fields)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        kinds = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(source))
            passed = batch.select([n for n in batch.schema.names if n != "_source_text"])
            start, size, group = 0, 0, []
            for i in range(len(texts)):
                group.append(texts[i].as_py() or "")
                size += len(group[-1])
                if size >= group_characters or i == len(texts) - 1:
                    piece = passed.slice(start, len(group))
                    new = [pa.array(values, type=kind) for values, kind in zip(zip(*function(group)), kinds)]
                    yield pa.RecordBatch.from_arrays([*piece.columns, *new], names=[*piece.schema.names, *names])
                    start, size, group = i + 1, 0, []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from results(batches)
        release_memory()

    return kept.mapInArrow(run, schema)


def release_memory() -> None:
    """Hand back what was freed: Spark keeps its Python workers, and their
    allocators would hold on to it while the JVM or other workers need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def to_arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type as convert

    return convert(kind)
