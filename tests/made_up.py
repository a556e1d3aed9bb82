"""Small test tables. All names, files and replies are synthetic; many are malformed on purpose."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shelfsort.sources.catalog import SCHEMAS
from shelfsort.sources.xlsx import write_sheet

PRODUCTS_BY_LABEL = {
    "Food": [
        "rye bread",
        "peach",
        "noodle",
        "noodles",
        "goat cheese",
        "fudge",
        "chutney",
        "steak",
    ],
    "Drinks": [
        "green tea",
        "cider",
        "IPA",
        "milk drink",
        "tonic",
        "kefir",
        "mead",
        "rtd latte",
    ],
    "Home Care": [
        "mop",
        "washing-up liquid",
        "bin liner",
        "foil",
        "polish",
        "wick",
        "carpet peg",
    ],
    "Personal Care": [
        "hair dye",
        "razor",
        "2-in-1",
        "nail polish",
        "floss",
        "rouge",
        "face wax",
    ],
    "Other": [
        "kite",
        "pet bowl",
        "stapler",
        "animal mask",
        "yo-yo",
        "pets",
        "sock",
        "lamp",
    ],
}
DEFINITIONS = {
    "Food": "Things to eat or cook: pantry staples, bakery and savoury treats.",
    "Drinks": "Liquid refreshments, sparkling or fermented, from café to cellar.",
    "Home Care": "Supplies for a tidy house: scouring, dusting and rinsing.",
    "Personal Care": "Toiletries for bathing, styling and pampering.",
    "Other": "None of the rest.",
}
EDGE_CASE_NAMES = [
    None,
    "",
    "   ",
    "\u3000\x1f",
    "nan",
    "N/A",
    "\u200b",
    "\u0301",
    "x",
    "TOTAL",
    " total market ",
    "Total  Market",
    "Misc.",
    "mısc",
    "Pet-Bowls",
    "Carpet",
    "\xa0Cider\t",
    "CIDERS",
    "ci der",
    "Peaches",
    "peachs",
    "Noodleses",
    "Green-Tea",
    "green\n\ttea",
    "Thé Vert_2",
    "The\u0301 Vert_2",
    "Ｃｉｄｅｒ",
    "İPA",
    "ΟΔΟΣ ΟΔΟΣ",
    "녹차",
    "緑茶 🍵🍵 ガ",
    "Foil™ ½",
    "ﬂoss",
    "a\x00b",
    "mop\x85mop",
    "mop/foil&razor+IPA.",
    "-mop",
    "c+ mop",
    'Say "cheese", \\ twice',
    "${spark.master} it's",
    "aaaaaaaaaaaaaaaaaaaaaaaa",
    "tonic " * 300,
    "z" * 5000,
    "Cider Razor",
    "12345",
    "pantry staples, bakery and savoury treats to eat or cook",
    "sparkling or fermented liquid refreshments from cellar to café",
    "toiletries for bathing, styling and pampering mop",
]
LABEL_VARIANTS = [
    None,
    "",
    "Toys",
    " Food ",
    "DRINK",
    "homecare",
    "Home-Care",
    "personal care\xa0",
]
EDGE_CASE_REPLIES = [
    None,
    "",
    "busy",
    "} {",
    "{}",
    '{"items": null}',
    '{"items": {}}',
    '{"items": "[]"}',
    '{"Items": []}',
    '{"items": []}',
    '{"items": [],}',
    "{'items': []}",
    '{"items": [{"index": 1}',
    '{"items": []} or {"items": []}',
    '{"items": []},{"a": 1}',
    '{"items": []}] {"a": 1}',
    '{"items": [{"index": 1, "confidence": NaN}]}',
    '{"items": [{"index": 01}]}',
    '{"items": [{"index": 1, "rationale": "two\nlines"}]}',
    '{"items": 1, "items": [{"index": 3, "index": 2, "label": "drink"}]}',
    r'{"a": 1, "a": 2, "items": ["{\"index\": 1}", "\u007b\"index\": 2}", {"index": 3}]}',
    '{"items": [{"index": 1, "confidence": 1e400}, {"index": 2, "confidence": -1E+400}]}',
    '{"items": [{"index": 1, "confidence": "Infinity", "rationale": "{braced}"}]}',
    'Sure! ```json\n{"items": [{"index": 1, "rationale": " has } and \\u00e9 "}]}\n``` Done.',
    json.dumps(
        {"items": [7, None, [{"index": 1}], '{"index": 2}', {"index": 3, "label": 5}]}
    ),
    json.dumps(
        {
            "items": [
                {"index": i} for i in (0, -1, 4, 1e30, "1.0", "one", True, None, [1])
            ]
        }
    ),
    json.dumps(
        {"items": [{"index": i, "label": "FOOD"} for i in (1.9, "2", 0.5, 3.0)]}
    ),
    json.dumps(
        {"items": [{"index": 1, "label": label} for label in ("food", "homecare")]}
    ),
    *(
        json.dumps(
            {
                "items": [
                    {"index": 2, "label": ["food"], "confidence": value, "more": {}}
                ]
            }
        )
        for value in (
            "0.7",
            "high",
            "70%",
            "nan",
            "1d",
            90,
            -2,
            None,
            True,
            0.00005,
            0.88375,
            1e-9,
        )
    ),
]
EDGE_CASE_FILES = [
    ("a.txt", None, "name\nmop\n"),
    ("csv", None, ""),
    ("a.csv", None, ""),
    ("a.csv", None, "\ufeff\r\n\n"),
    ("a.CSV", None, "\ufeffid,name"),
    ("a.csv", None, "a,b\n"),
    ("a.csv", None, 'name\n"mop\n'),
    ("a.csv", None, '"name\n'),
    ("a.csv", None, "a,b\n1,2,\n"),
    ("a.csv", "Name", "name\nmop\n"),
    ("a.csv", "", "name,category\nmop,cider\nfoil\n"),
    ("a.csv", "b", "name,b\nmop,1\n,\n"),
    ("a.csv", None, "a,b\n1,-2.5e3\n.5,NA\n"),
    ("a.csv", None, "a,b,c\n1,,x\n2,1x,\n"),
    ("a.csv", None, "NA,,NA\nmop,foil,cider\n"),
    (
        "a.csv",
        None,
        '\n"name"\r\n\r\n"a ""b"", c\r\nd"\r\n12" mop\r\n""\r\n \r\n"N/A"\r\nx\\',
    ),
]
CONFIGS = [
    (None, None),
    ("# nothing\n", 50),
    ("llm_batch_size: 10\nllm_model: small\n", 0),
    ("{rule_final_confidence: 0.55, llm_final_confidence: 1}", None),
    (
        "llm_trigger_confidence: 0.5\nllm_trigger_confidence: 0.9\nllm_final_confidence: 0.4",
        None,
    ),
    ("semantic_final_confidence: 0.2", None),
    ("- 1", None),
    ("a: [", None),
    ("seed: 1", None),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_START_TIME = datetime(2025, 1, 1)


def write_tables(output_dir, rows_by_table):
    for name, rows in rows_by_table.items():
        write_rows(f"{output_dir}/{name}.parquet", name, rows)


def write_rows(path, table_name, rows):
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def generate_tables():
    """Return each table's rows as tuples, keyed by table name. The output is deterministic."""
    rng = random.Random(7)
    labelled_names = [
        (f"{prefix} {product}".strip().title(), label)
        for label, products in PRODUCTS_BY_LABEL.items()
        for product in products
        for prefix in ("", "fresh", "value", "family size", "luxury")
    ]
    names = [name for name, _ in labelled_names] + EDGE_CASE_NAMES
    requests, replies = _generate_annotation_logs(rng, names)
    return {
        "category_rows": _generate_category_rows(rng, names),
        "labelled_categories": _generate_labelled_rows(rng, labelled_names),
        "reviewed_categories": _generate_review_entries(rng, names),
        "category_files": _files(rng, labelled_names),
        "annotation_requests": requests,
        "annotation_replies": replies,
        "category_workbooks": [
            (0, b""),
            (1, write_sheet([["category_name"], ["Mop"]])),
        ],
        "run_configs": [
            (config_id, *config) for config_id, config in enumerate(CONFIGS)
        ],
        **_generate_taxonomy_tables(),
    }


def _random_timestamp(rng):
    return _START_TIME + timedelta(hours=rng.randrange(0, 24 * 88, 12))


def _generate_category_rows(rng, names):
    """Generate skewed rows: a third share one name, and retailers range from most rows to one."""
    skewed_names = names * 2 + ["Green Tea"] * len(names)
    sales = [
        (rng.choices(["R1", "R2", "R3"], [12, 6, 1])[0], name) for name in skewed_names
    ]
    sales += [("blank", " "), *(("tea", f"Green Tea {i}") for i in range(13))]
    sales += [
        ("two", f"{product} {i}") for product in ("Mop", "Cider") for i in range(7)
    ]
    rows = []
    for row_id, (retailer, name) in enumerate(sales):
        received_at = _random_timestamp(rng)
        delay_hours = rng.choice([None, -5, 1, 48, 49, 900])
        recorded_at = (
            None if delay_hours is None else received_at - timedelta(hours=delay_hours)
        )
        amount = rng.choice([None, 0, -250, 250, 1999])
        rows.append(
            (
                row_id,
                retailer,
                rng.choice(names),
                name,
                amount,
                recorded_at,
                received_at,
            )
        )
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _generate_labelled_rows(rng, labelled_names):
    examples = rng.choices(labelled_names, k=400)
    examples += [(name, rng.choice(LABEL_VARIANTS)) for name, _ in examples[:60]]
    examples += [(name, rng.choice(LABEL_VARIANTS)) for name in EDGE_CASE_NAMES]
    rows = [
        (
            i,
            f"R{i % 3}",
            name,
            label,
            rng.choice([label, *LABEL_VARIANTS]),
            _random_timestamp(rng),
        )
        for i, (name, label) in enumerate(examples)
    ]
    return [*rows, *rows[:20], (-1, "silent", "Mop", None, None, datetime(2024, 2, 29))]


def _generate_review_entries(rng, names):
    return [
        (
            entry_id,
            rng.choice([None, 'see "old"\nsheet']),
            rng.choice([*names[::3], "Only Here", None, " "]),
            rng.choice(LABEL_VARIANTS),
            rng.choice([None, 0.5, 80.0]),
            rng.choice([None, "manual", "Manual", "supplier"]),
            rng.choice([None, _START_TIME, _START_TIME + timedelta(days=1)]),
        )
        for entry_id in range(200)
    ]


def _files(rng, labelled_names):
    files = list(EDGE_CASE_FILES)
    for size in (3, 3, 20, 150):
        lines = (
            f"{i},{name}\n"
            for i, (name, _) in enumerate(rng.choices(labelled_names, k=size))
        )
        files.append(("shelf.csv", None, "id,Category Name\n" + "".join(lines)))
    return [
        (i, *file, _random_timestamp(rng)) for i, file in enumerate([*files, files[-2]])
    ]


def _generate_annotation_logs(rng, names):
    requests, replies = [], []
    for batch_id, response in enumerate(EDGE_CASE_REPLIES):
        requests.append(
            (batch_id, [None, f" odd {batch_id} ", " "], _random_timestamp(rng))
        )
        replies.append((batch_id, 1, response, _random_timestamp(rng)))
    for batch_id in range(100, 160):
        if batch_id % 15:
            requests.append(
                (batch_id, rng.choices(names, k=12), _random_timestamp(rng))
            )
        for attempt in rng.sample(range(5), rng.randrange(6)):
            items = [
                {
                    "index": index,
                    "label": rng.choice(LABEL_VARIANTS),
                    "confidence": rng.random(),
                }
                for index in rng.choices(range(1, 13), k=12)
            ]
            valid_json = json.dumps({"items": items})
            response = rng.choices(
                [valid_json, valid_json[:-9], '{"error": 1}'], [5, 5, 1]
            )[0]
            replies.append(
                (
                    batch_id,
                    attempt,
                    response,
                    _random_timestamp(rng).replace(day=1, hour=0),
                )
            )
    return [*requests, (999, [], _START_TIME)], replies + replies[::7]


def _generate_taxonomy_tables():
    core = [
        (label, kw)
        for label, products in PRODUCTS_BY_LABEL.items()
        for kw in products[:5]
    ]
    core += [
        ("Food", "goat cheese"),
        ("Drinks", "peach"),
        ("Drinks", "thé"),
        ("food", "fudge"),
    ]
    core += [
        ("Food", ""),
        ("Home Care", "-mop"),
        ("Home Care", "c+"),
        ("Food", "green  tea"),
    ]
    large = core + [(label, f"Fresh {kw}") for label, kw in core]
    large += [("Drinks", f"blend no. {i}") for i in range(600)] + [("Food", "value")]
    aisle_labels = {
        "Cellar": "Drinks",
        "Larder": "Food",
        "Cupboard": "Home Care",
        "Empty": "Nothing",
    }
    aisle = [
        (name, kw)
        for name, label in aisle_labels.items()
        for kw in PRODUCTS_BY_LABEL.get(label, [])
    ]
    dictionaries = {"core": core, "large": large, "aisle": [*aisle, ("Garage", "kite")]}
    entries = [
        (name, *entry) for name, keywords in dictionaries.items() for entry in keywords
    ]
    return {
        "taxonomy_keywords": [(i, *entry) for i, entry in enumerate(entries)][::-1],
        "taxonomy_labels": [
            *(
                (label, "super", i, text)
                for i, (label, text) in enumerate(DEFINITIONS.items())
            ),
            *(
                (name, "aisle", -i, f"{name} shelves")
                for i, name in enumerate(aisle_labels)
            ),
        ],
        "aisle_rules": [
            (9, "add", "Cellar", ["fresh "], [None], 0.35),
            (1, "stop_word", None, ["luxury", "c+", ""], None, 0.91),
            (2, "stop_name", None, ["nan", "n/a", "luxury mop", None], None, 0.97),
            (3, "add", "Larder", ["tea", "peach"], ["value"], 1.5),
            (4, "multiply", "Cellar", ["fresh"], None, 0.0),
            (5, "add", "Cupboard", ["family"], [], -1.0),
            (6, "add", "Garage", ["kite"], None, 1.0),
            (7, "divide", "Larder", ["a"], None, 2.0),
            (8, "add", "Empty", ["", None], None, 5.0),
            (10, "stop_word", None, [], None, 0.5),
        ],
    }
