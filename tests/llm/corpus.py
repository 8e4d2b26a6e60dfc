"""A small test corpus covering edge cases. All words, data and credentials are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

TOXIC_WORDS = ["blorg", "snarf", "grumpel"]


def generate_text(seed, n_words):
    """Generate random words of two or three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "an be ço da el fi gu ho ít ja ko lu me nö op".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def generate_toxic_text(seed, n_words):
    """Generate text with three toxic words inserted at random positions."""
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def token(seed, prefix="", alphabet="0123456789abcdef", length=40):
    """Generate a random string that looks like a credential."""
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


BENCHMARK_ROWS = [
    (2, generate_text("item", 25)),
    (10, generate_text("item", 12).upper()),
    (10, "Short, one!"),
    (None, generate_text("nameless", 10)),
    (4, "zyx"),
    (5, "..."),
    (6, None),
]

_EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "two words",
    "a a a a",
    "a b a b a b c\n\na b\n \n \na b\na b ",
    "İstanbul ΣΟΦΟΣ K \u00a0nbsp\u2003em\u3000 wide \x85 e\u0301 😀😀 日本語 の 文\x00nul",
    "it's  two  spaces \n\n then\n<|endoftext|> and<|startoftext|>, x.y! #*$%&|<> 12345 ",
    "x" * 3000,
    "ab " * 900,
    generate_text("very long", 40_000),
    f"{generate_text(1, 30)} {BENCHMARK_ROWS[0][1].title()}; short ONE {generate_text(2, 30)}",
    f"é😀 {BENCHMARK_ROWS[3][1]} ZYX",
    "ends with short",
    "one starts the next",
    f'é😀 Api_Key": \'{token(1)}\' and AKIA{token(2, "", "ABCDXYZ234567", 16)} token=short',
    f"passwd=secret={token(3, length=9)} {token(4, length=15)} to\u212aen={token(5).upper()}",
    "Write to jane.doe@example.com or call +1 (202) 555-0143.",
]


def make_document_rows():
    """Build normal, toxic and edge-case documents, with duplicates and null or repeated IDs."""
    shared_passage = generate_text("shared", 70)
    texts = [
        *(
            (
                generate_toxic_text(i, 60)
                if i % 5 == 0
                else f"{generate_text(i, 70)}\nHome | About"
            )
            for i in range(150)
        ),
        *_EDGE_CASE_TEXTS,
        *(
            f"{generate_text(-i, 40)}\n{shared_passage}\n{generate_text(-i - 0.5, 40)}"
            for i in range(1001, 1004)
        ),
        *(
            generate_text("copied", 600) + suffix
            for suffix in ("", "", " end", " other end")
        ),
    ]
    duplicate_row = (500, generate_text("repeated", 80))
    extra_rows = [
        duplicate_row,
        duplicate_row,
        (500, generate_text("same id", 80)),
        (-(2**62), generate_text("first", 60)),
    ]
    extra_rows += [(None, generate_text("no id", 80)), (None, None)]
    langs = ["xx", None, "xx"]
    sites = [None, *["site0", "site1"] * 5]
    rows = [
        (doc_id, text, langs[n % 3], sites[n % 11], None if text is None else len(text))
        for n, (doc_id, text) in enumerate([*enumerate(texts), *extra_rows])
    ]
    return random.Random(0).sample(rows, len(rows)) + rows[1:2]


def make_label_rows():
    return [
        *((i, int(i % 5 == 0)) for i in range(120)),
        (1, 0),
        (121, None),
        (None, 1),
        (999, 1),
    ]


def write_corpus(folder, documents=(), labels=(), benchmark=()):
    """Write the three corpus tables, splitting the documents across several files."""
    (folder / "documents.parquet").mkdir()
    for part in range(3):
        table = make_arrow_table(documents[part::3], DOCUMENTS_SCHEMA)
        pq.write_table(table, folder / "documents.parquet" / f"part-{part}.parquet")
    pq.write_table(make_arrow_table(labels, LABELS_SCHEMA), folder / "labels.parquet")
    pq.write_table(
        make_arrow_table(benchmark, BENCHMARK_SCHEMA), folder / "benchmark.parquet"
    )
    return str(folder)


def read_texts(folder, table_name="documents"):
    """Return the ID and text of each row, replacing null text with an empty string."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return [
        (row_id, text or "")
        for row_id, text in zip(table[0].to_pylist(), table["text"].to_pylist())
    ]


def lower_ascii(text):
    return text.encode().lower().decode()
