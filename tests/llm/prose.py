"""Synthetic text, edge-case rows and input folders for the corpus operator tests."""

from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = "the an er in on re ed nd ha at en es of or nt ea ti to it st io le is ou ar as de ve".split()


class TextGenerator(Random):
    """Seeded random text generator whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int = 0, syllables: list[str] = _SYLLABLES):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(syllables, k=self.randint(1, 4)))
            for _ in range(20_000)
        ]
        self._weights = list(
            accumulate(1 / rank for rank in range(3, len(self.vocabulary) + 3))
        )

    def words(self, count: int) -> list[str]:
        return self.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_changes: int) -> str:
        """Return `text` with `num_changes` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_changes):
            words[index] = self.choice(self.vocabulary) + "x"
        return " ".join(words)

    def odd_rows(self) -> list[tuple]:
        """Return edge cases: nulls, blanks, a very long text and word, and duplicate rows and IDs. IDs start at 9000."""
        duplicate_text = self.text(60)
        texts = [
            None,
            "",
            " \t\n\r\x0b\x0c\n",
            "Ünï\u00a0CODE \x00 \U0001f33f\u2028x İ",
        ]
        texts += [self.text(120_000), "z" * 600_000]
        rows = [
            (9100, duplicate_text),
            (9100, duplicate_text),
            (9101, self.text(60)),
            (9101, self.text(60)),
        ]
        return [
            *enumerate(texts, start=9000),
            *rows,
            (None, self.text(60)),
            (None, self.text(60)),
            (None, None),
        ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns or need escaping."""
    names = [
        "row",
        "number",
        "doc_hash",
        "doc_rank",
        "node",
        "spans",
        "range",
        "key_0",
        "a.b `c`",
        *extra_names,
    ]
    return df.select("*", *(F.lit("own").alias(name) for name in names))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the `documents` or `benchmark` table to Parquet from (id, text) rows."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                "item_id" if name == "benchmark" else "doc_id": pa.int64(),
                "text": pa.string(),
            }
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def remove_spans(text: str | None, spans: list) -> str | None:
    removed_offsets = {offset for start, end in spans for offset in range(start, end)}
    return text and "".join(
        char for offset, char in enumerate(text) if offset not in removed_offsets
    )
