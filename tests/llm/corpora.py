"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightlake.sources.literals import create_literal_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ne", "ba", "di"),
    "bb": ("schw", "ück", "ötz", "pfl", "ärg", "eicht", "ung", "zw"),
    "cc": ("жи", "до", "ры", "ць", "ню", "ша", "вё", "гу"),
}

# Null, empty and blank texts, unusual whitespace, characters of every UTF-8 length, and long repeats.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 34 !?",
    "Don't  STOP,it's İstanbul's ÉTÉ \u00a0 \u2003\n\n  end \x1c \x85 'll  ",
    "日本語のテキスト 🙂🙂 e\u0301 \x00 nul <|endoftext|> done",
    "a" * 3000,
    "ab " * 700,
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(
    long_text_words: int = 200_000,
) -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=9000),
        (9100, generate_text(100, long_text_words)),
        (9101, generate_text(101, 80)),
        (9101, generate_text(101, 80)),
        (9102, generate_text(102, 80)),
        (9102, generate_text(103, 80)),
        (None, generate_text(104, 80)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra: Iterable[str] = ()
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows in up to three partitions.

    Each ``extra`` column holds its own name as a literal.
    """
    df = create_literal_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return df.withColumns({name: lit(name) for name in extra})


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as row tuples."""
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return list(
        zip(*(arrow_table[column].to_pylist() for column in columns), strict=True)
    )


def write_corpus(
    data_dir: Path, docs: Iterable[Sequence], labels: Iterable[Sequence] = ()
) -> str:
    """Write ``(doc_id, text, lang)`` and ``(doc_id, toxic)`` rows and return the directory path."""
    string_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [(*row, None, len(row[1] or "")) for row in docs],
        ),
        "labels": ({"doc_id": long_type, "toxic": pa.int32()}, labels),
    }
    for name, (fields, rows) in tables.items():
        records = [dict(zip(fields, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random strings from fragments that exercise tokenizer split pattern boundaries."""
    rng = random.Random(count)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u2028\u3000\u200b",
        " ",
        " ",
        "  ",
        *"'.,-1é©à語🙂",
    ]
    fragments += ["'s", "'ll", "the", "ing", "S", "23"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(count)]
