"""Apply a Python function to every text of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


#: Characters of the texts that a function gets at once, unless a single text is longer.
GROUP_CHARS = 2_000_000


def map_text_groups(table: DataFrame, id_column: str, text_column: str, make: Callable[[], Callable[[list[str]], list[tuple]]], fields: str) -> DataFrame:
    """One row per input row: the id and what the function returns for the text.

    `make` is called once per task and returns the function, so that the function can
    keep state (a cache, a decoded model) for the task.  The function gets a list of texts and
    returns a tuple for each.  A null text counts as empty.  `fields` declares the returned
    columns as DDL.  Other columns are not carried.
    """
    schema = T.StructType([table.schema[id_column], *T.StructType.fromDDL(fields)])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            start, group, waiting = 0, [], 0
            for place, value in enumerate(batch.column(1), 1):
                group.append(value.as_py() or "")
                waiting += len(group[-1])
                if waiting >= GROUP_CHARS or place == batch.num_rows:
                    arrays = [pa.array(column, field.type) for column, field in zip(zip(*function(group)), list(types)[1:])]
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:place].cast(types[0].type), *arrays], schema=types)
                    start, group, waiting = place, [], 0

    return table.select(F.col(id_column), F.col(text_column)).mapInArrow(run, schema)


def map_texts(table: DataFrame, id_column: str, text_column: str, make: Callable[[], Callable[[str], tuple]], fields: str) -> DataFrame:
    """As `map_text_groups`, for a function that takes one text."""

    def make_for_group():
        function = make()
        return lambda texts: [function(text) for text in texts]

    return map_text_groups(table, id_column, text_column, make_for_group, fields)
