"""A small test corpus with many edge cases. All texts, benchmark items and URLs are synthetic."""

import random
from collections import namedtuple

Doc = namedtuple("Doc", "row doc_id text lang source")
Page = namedtuple("Page", "row url text")

DOC_SCHEMA = "row bigint, doc_id bigint, text string, lang string, source string"
PAGE_SCHEMA = "row bigint, url string, text string"
ITEM_SCHEMA = "item_id bigint, text string"

# Names that collide case-insensitively with the operators' intermediate and output columns,
# plus one that needs escaping.
CONFLICTING_COLUMN_NAMES = [
    "input",
    "doc",
    "words",
    "spans",
    "key",
    "place",
    "queue",
    "offset",
    "x",
    "stratum",
    "guess",
    "lines",
    "url_key",
    "copy",
    "stays",
    "N_Words",
    "Size",
    "Kept",
    "score",
    "host",
    "shard",
    "target",
    "item_id",
    "mix_offsets",
    "odd. `name`",
]

_SYLLABLES = {
    "en": "th er on an re he in ed ly wh".split(),
    "de": "sch ung ei ü ß ge keit ö".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "Two\twords",
    "12 34 !?",
    "É é",
    "é é",
    "no\u00a0break\u3000here \x1f\x00",
    "绿茶 🍵 " * 30,
    "a b c",
    "x" * 70,
    "x" * 69 + "y",
    "la " * 200,
    "line\n\n \nline\r\nline\nline \n#1 <b> 5% & $|*",
]


def generate_prose(rng, n_words, lang="en"):
    """Generate sentences of random words with occasional line breaks."""
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", "\n"], [20, 2, 1])[0] for word in words
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_benchmark_items():
    rng = random.Random(5)
    items = [
        (i, generate_prose(rng, size))
        for i, size in enumerate([6, 14, 14, 24, 40, 70, 300])
    ]
    items += [
        (10 + i, "which of these is true " + generate_prose(rng, 20)) for i in range(4)
    ]
    return [
        *items,
        items[1],
        (20, "Quokka, numbat!"),
        (21, None),
        (22, "?"),
        (None, "p q r s t u"),
    ]


def documents():
    """Generate a corpus skewed towards one source.

    Mixes ordinary texts with exact duplicates, near-duplicates, repeated passages, benchmark
    contamination and low-quality text.
    """
    rng = random.Random(1)
    item_texts = [text for _, text in make_benchmark_items()]
    langs = rng.choices(["en", "de"], [2, 1], k=260)
    base_docs = [
        (generate_prose(rng, rng.randint(30, 160), lang), lang) for lang in langs
    ]
    passage, original = generate_prose(rng, 60).split(), generate_prose(rng, 200)
    texts = [text for text, lang in base_docs if lang == "en"][:4] * 3
    texts += [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(40)]
    for _ in range(12):
        texts.append(original := apply_random_edits(rng, original, 2))
    for size in (34, 35, 36, 60, 60):
        texts.append(
            generate_prose(rng, 50)
            + "  ".join(passage[:size])
            + " "
            + generate_prose(rng, 9)
        )
    texts.append(" ".join([*passage[:35], "between", *passage[20:], *passage[:40]]))
    texts += [
        generate_prose(rng, 40) + item.upper() + ", " + generate_prose(rng, 40)
        for item in item_texts[:9]
    ]
    texts += [
        generate_prose(rng, 40) + apply_random_edits(rng, item_texts[5], n_edits)
        for n_edits in (1, 2, 3, 4, 6)
    ]
    texts += [
        generate_prose(rng, 30) + " ".join(item_texts[3].split()[:size])
        for size in (19, 20, 21)
    ]
    texts += [
        generate_prose(rng, 25) + "quokka numbat p q r s t u",
        item_texts[1] + item_texts[2],
    ]
    texts += [
        " | ".join(generate_prose(rng, 60).split()),
        generate_prose(rng, 60).upper().replace(" ", "!! "),
    ]
    texts += [
        generate_prose(rng, 40_000) + item_texts[4] + " ".join(passage),
        *EDGE_CASE_TEXTS,
    ]

    labelled = [
        *base_docs,
        *((text, "en") for text in texts),
        (generate_prose(rng, 50), None),
    ]
    rng.shuffle(labelled)
    sources = rng.choices(
        ["hot", "b", "B", "é", "", None], [8, 3, 2, 1, 1, 1], k=len(labelled)
    )
    rows = [(3 * i - 30, *pair, sources[i]) for i, pair in enumerate(labelled)]
    return [Doc(i, *row) for i, row in enumerate(rows)]


def make_documents_with_edge_case_ids():
    """Return ``documents()`` plus duplicate rows, duplicate ids, null ids and all-null rows."""
    rng, docs = random.Random(2), documents()
    duplicate_text = generate_prose(rng, 50)
    rows = [doc[1:] for doc in docs[:3]] + [
        (docs[5].doc_id, generate_prose(rng, 50), "en", "b")
    ]
    rows += [
        (None, text, "en", "b")
        for text in (
            duplicate_text,
            duplicate_text,
            generate_prose(rng, 50),
            docs[7].text,
        )
    ]
    rows += [(None, None, None, None)] * 2
    return docs + [Doc(i, *row) for i, row in enumerate(rows, len(docs))]


def make_pages():
    rng, rows = random.Random(3), []
    hosts = ["shop.example.net"] * 4 + [
        "casino.net",
        "a.example.com",
        "Wiki.ORG",
        "casino.example",
    ]
    for i in range(300):
        host = rng.choice(hosts)
        lang = rng.choice(["en", "de", "fr"])
        lines = [
            f"Welcome to {host}",
            generate_prose(rng, 30),
            "",
            " Imprint\r" if i % 2 else "Imprint",
        ]
        lines += ["Sale!", "Sale!"] * (i % 9 == 0)
        url = f"https://{host}/{lang}/{i}{rng.choice(['', '?a=/', '#b'])}"
        rows.append((url, "\n".join(lines)))
    edge_case_urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "HTTP://EXAMPLE.NET/EN/",
        "http://notexample.net/en/",
        "http://example.net?/en/",
        "a://x.org/fr/://y.net/",
        "ftp://é.net/🍵",
        "http://planet/",
        "http://x.net:80/",
        "http://x.org/fr/\nnext",
        "http://" + "a." * 9000 + "net/",
    ]
    rows += (
        [(url, "Imprint") for url in edge_case_urls]
        + rows[:2]
        + [(None, "Imprint")] * 3
    )
    for i in range(30):
        rows.append(
            (f"http://tie.example/{i}", "three" * (i < 3) + "\n" + "four" * (i < 4))
        )
    rows += [(rows[0][0], text) for text in (None, "", "Imprint\nown\n" * 20_000)]
    return [Page(i, *row) for i, row in enumerate(rows)]
