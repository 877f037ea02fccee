"""Small corpus tables for the tests. All texts, pages and toxic examples are synthetic."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key_id",
    "key_hash",
    "row",
    "node",
    "score",
    "spans",
    "rate",
    "n_copies",
    "copy",
    "a.b",
)
COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def generate_text(
    seed: int, n_words: int, prefix: str = "w", vocabulary: int = 400
) -> str:
    rng = random.Random(seed)
    return " ".join(f"{prefix}{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def generate_clustered_vectors(
    seed: int, n_rows: int, n_dims: int, noise_std: float
) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_rows // 6, n_dims))
    noise = noise_std * rng.normal(size=(n_rows, n_dims))
    return (
        (centroids[rng.integers(len(centroids), size=n_rows)] + noise)
        .astype(np.float32)
        .tolist()
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    passage = generate_text(1, 70)
    long_text = generate_text(2, 900)
    item_text = generate_text(3, 25)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "one  TWO",
        "ÄÖ straße İ 漢字 😀 no break \x00 \x1c <|endoftext|> " + "x" * 70,
        "ÄÖ straße İ 漢字 😀 no break \x00 \x1c <|endoftext|> " + "x" * 69 + "y",
        "la " * 120,
        long_text,
        long_text.upper(),
        replace_words(long_text, 450),
        f"{generate_text(4, 30)}\n{passage}\n\n{generate_text(5, 9)}",
        passage.replace(" ", " \t"),
        f"{generate_text(6, 60)} {generate_text(7, 5)} {generate_text(6, 60)}",
        f"{generate_text(8, 6_000)} {item_text.upper().replace(' ', ', ')}! {passage}",
        " ".join(item_text.split()[3:12]),
        " ".join(item_text.split()[3:13]),
        *(generate_text(seed, 40, "wv"[seed % 2]) for seed in range(20, 50)),
        *(f"{generate_text(seed, 20)} you idiot, you moron" for seed in range(50, 60)),
    ]
    documents = [
        (i, text, "vv" if "v" in (text or "") else "ww") for i, text in enumerate(texts)
    ]
    documents += [
        (100, generate_text(9, 55), None),
        (100, generate_text(9, 55), None),
        (100, generate_text(10, 55), "ww"),
        (None, generate_text(11, 55), "ww"),
        (None, long_text, "ww"),
        (None, None, None),
        (-1, generate_text(12, 55), "ww"),
    ]
    labels = [(i, int("idiot" in (text or ""))) for i, text in enumerate(texts)]
    vectors = generate_clustered_vectors(0, 60, 4, 0.2)
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [0.0] * 4,
        [1, None, 0, 0],
        [math.nan] * 4,
        [math.inf, 1, 1, 1],
    ]
    extreme_vectors = [
        [1e-40, 0, 0, 0],
        [3e38, 0, -0.0, 0],
        [3e38, 0, 0, 0],
        [1, 2],
        [2, 4],
        [5],
    ]
    html = "<p>größer</p>\r\n\r\nWARC/1.1\r\n"
    return {
        "documents": documents,
        "labels": [*labels, labels[-1], (100, None), (None, 1), (999, 1)],
        "benchmark": [
            (2, item_text),
            (10, item_text),
            (10, item_text),
            (3, "One, two."),
            (4, "ONE"),
            (5, None),
        ]
        + [
            (6, "?!"),
            (7, "la " * 14),
            (8, generate_text(5, 9)),
            (None, generate_text(11, 12)),
        ],
        "pages": [
            (5, "https://example.org/a b\r\nWARC-Type: x", html),
            (3, "https://example.org/ü", html),
            (3, "https://example.org/ü", html),
            (9, None, None),
            (7, "", ""),
            (None, "https://example.org/", html),
            (None, None, "only here"),
            (8, "https://example.org/long", generate_text(13, 1_000_000)),
        ],
        "embeddings": [
            *enumerate([*vectors, *invalid_vectors, *extreme_vectors]),
            (0, vectors[0]),
            (None, vectors[1]),
        ],
    }


def write_corpus(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all five tables, empty by default, with extra columns to test name collisions."""
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            {**columns, **dict.fromkeys(CONFLICTING_COLUMNS, pa.string())}
        )
        records = [
            dict(zip(schema.names, (*row, *CONFLICTING_COLUMNS)))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
