"""Small test corpora. All text is synthetic, and some is deliberately malformed."""

import os
import random
import re
from functools import cache

from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Output and intermediate column names used by the operators, plus two names that need quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "id",
        "key",
        "size",
        "label",
        "score",
        "kept",
        "content",
        "count",
        "row",
        "document",
        "epoch",
        "start",
    ),
    *(
        "n_words",
        "n_tokens",
        "toxic",
        "_salt",
        "_range",
        "_right_source",
        "a.b",
        "a `b`",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "12 345 !?",
    "no break     wide　 space\u0085   \n",
    "nul\x00inside \x1c \x1f end ",
    "emoji 🌦️ and 漢字。 and Ünïcödé İ.",
    "it's  they'll   <|endoftext|> we'd.\r\n\r\n  Next,line...",
    "x" * 3000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    seed,
    num_words=80,
    syllables=("ba", "ko", "mi", "tu", "ren", "sal", "do", "vi", "ne", "lor"),
):
    """Generate random words grouped into sentences and lines."""
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        parts.append(
            word + (".\n" if position % 24 == 0 else ". " if position % 8 == 0 else " ")
        )
    return "".join(parts).rstrip(". \n") + "."


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_clashing_columns(df, but=()):
    return df.withColumns(
        {name: df[0].isNull() for name in COLLIDING_COLUMN_NAMES if name not in but}
    )


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))


@cache
def plain_tokenizer():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(text):
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def brute_force_components(ids, has_edge):
    """Map each ID to its degree and the smallest ID in its connected component, by comparing all pairs."""
    neighbours = {
        src: [dst for dst in ids if dst != src and has_edge(src, dst)] for src in ids
    }
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {
        node_id: (len(neighbours[node_id]), component_ids[node_id]) for node_id in ids
    }
