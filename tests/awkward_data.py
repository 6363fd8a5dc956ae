"""Edge-case test data. All values, including the corrupted text, are synthetic."""

import itertools
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyframe.datasets import census, sales

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HEADER = ", ".join(census.FILE_COLUMNS)

# The last two sort differently by code point than by UTF-16 code unit.
LEVELS = [
    *[
        None,
        "",
        " ",
        "?",
        " ? ",
        "??",
        "NA",
        "Unknown",
        "a",
        "A",
        "a\t",
        f"{WIDE_SPACE}a",
        "b\xa0",
    ],
    *[
        'O\'Neil, "Jr"',
        "back\\slash",
        "${env:HOME}",
        "__THIS__",
        "two\nlines",
        "cr\r\nlf",
        "#1",
    ],
    *["\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"],
]
INCOMES = [
    *[">50K", "<=50K", "<=50K"] * 6,
    *[">50K..", " <=50K. ", ">50K .", ">50k", "? ", "?.", ".", "", None],
]
AMOUNTS = [
    *["12", " 12 ", "+12", "12e-1", "1.", ".5", "1E3", f"7{WIDE_SPACE}", "0.1", "12\n"]
    * 2,
    *[
        "0",
        "-0",
        "-3",
        "1e-999",
        "1e999",
        "NaN",
        "Infinity",
        "12d",
        "0x1p3",
        "1,200",
        "1_0",
        ".",
    ],
    *["\N{ARABIC-INDIC DIGIT ONE}", "e5", "", " ", None],
]
MONTHS = [
    "2024-12",
    "2025-01",
    "2025-01",
    "2025-04",
    "2025-13",
    "2025/03",
    "2025-01\n",
    "",
    None,
]
UPLOADS = [
    '[{"region": "a", "category": "x", "amount": 5, "month": "2025-01"}, {}]',
    f'{BOM}\n ledger_2 =\n[{{"amount": -7, "region": "\\u00e9\\n", "extra": [1, {{"a": 2}}]}}]\n',
    'x=[{"amount": "12"}, {"amount": 1.0}, {"amount": 1e2}, {"amount": true}, {"amount": null}]',
    '[{"amount": 9223372036854775807, "region": "big"}, {"amount": 9223372036854775808}]',
    '[{"amount": [1], "region": ""}, {"amount": {"a": 1}, "region": 7}, {"amount": 3}]',
    *["[]", " [ ] ", "sales = []", "", " ", None, "null", "export failed"],
    *["sales = ", "a = b = []", "[], []"],
    *[
        '{"region": "a"}',
        "[1, 2]",
        "[null]",
        '[{"amount": 1}, 2]',
        '[[{"amount": 1}]]',
        '["a"]',
    ],
    *[
        '[{"amount": 1}',
        '[{"amount": 1}] trailing',
        '[{"amount": 1}][]',
        '[{"amount": 1}]}',
    ],
    *[
        "[{'amount': 1}]",
        "[{amount: 1}]",
        '""',
        '[""]',
        '[], "other": []',
        '[],"closed":true}',
    ],
    *['[{"amount":1}]],"x":[', '[{"amount":1}]],"closed":true} junk', "[],[{}]]} junk"],
    '[{"amount":{"a":1,"a":2}},{"amount":2}]',
]


def write_table(path, table, rows):
    """Write tuples to a single Parquet file using the table's schema."""
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def census_line(**fields):
    """Build a census CSV line in the standard column order, with ``fields`` overriding defaults."""
    defaults = {
        name: "7" if name in census.NUMERIC_COLUMNS else name[:3]
        for name in census.COLUMNS
    }
    return ", ".join((defaults | {"income": ">50K"} | fields).values())


def _random_respondent(rng, index, table):
    choice = rng.choice
    is_intake = table is census.INTAKE
    fields = {
        **{name: choice(LEVELS) for name in ("workclass", "education", "occupation")},
        "district_id": choice([1, 1, 1, 2, 3, 100 + index, None]),
        "age": choice([None, *range(20, 30)]),
        "fnlwgt": choice(
            [None, 5, 10**9 + rng.randrange(50), 10**9 + rng.randrange(50)]
        ),
        "education_num": choice([9, None, 12 if is_intake else 9]),
        "capital_gain": choice([0] * 15 + [9_999, -5]),
        "capital_loss": choice([None, 3]) if is_intake else None,
        "hours_per_week": choice([40] * 9 + [1, 38, 45, 99, None]),
        "marital_status": choice(["single", "?", "unseen" if is_intake else None]),
        "relationship": choice(["unseen", None]) if is_intake else None,
        "race": choice(["x", "y", "z"]),
        "sex": choice(["F", "M", "M", None]),
        "native_country": choice(["home"] * 6 + ["? ", "away", None]),
        "income": choice(INCOMES),
        "collected_at": _random_boundary_timestamp(choice),
    }
    return (2**40 + 3 * index, *[fields[name] for name in table.schema.names[1:]])


def _random_actual_and_predicted(choice):
    return choice([0, 0, 1, 1, None]), choice([0, 0, 1, 1, -1, None])


def _random_integer_amount(rng):
    return rng.choice([None, 0, -40, 2**33, *rng.sample(range(100), 12)])


def _random_boundary_timestamp(choice):
    """Return None or a timestamp on either side of a UTC day, week and month boundary."""
    monday = datetime(2025, 9, 1, tzinfo=timezone.utc)
    offsets = [
        timedelta(0),
        -timedelta(microseconds=1),
        timedelta(hours=20),
        timedelta(days=130),
    ]
    return choice([None, *[monday + offset for offset in offsets]])


def _census_files():
    line = census_line
    reversed_header = ",".join(reversed(census.FILE_COLUMNS))
    return {
        (1, True): [
            BOM + HEADER,
            line(),
            "",
            line(income="<=50K.", workclass="? ", age="9O"),
        ],
        (1, False): [line(age="99")],
        (2, False): [
            line(occupation='"Clerk, ""old"" "', race="\tpad"),
            line(fnlwgt="1.5"),
        ],
        (3, True): [
            reversed_header,
            ",".join(reversed(line(sex="NA", education="").split(", "))),
        ],
        (4, True): [HEADER],
        (5, True): [
            HEADER,
            line() + ",",
            line(income="junk"),
            line(native_country="?"),
        ],
        (6, True): [HEADER.replace("race", "Race").replace(", sex", ""), line()[3:]],
        (7, True): [
            f"note ,{HEADER}{WIDE_SPACE}, age",
            f"x, {line(occupation='?')}, 1",
        ],
        (8, True): [
            HEADER,
            line(income="refused."),
            line(income=">50k"),
            "31, cut off",
            " ",
        ],
        (9, True): [None, line()],
        (10, False): [""],
    }


def _sales_files():
    header = BOM + ",".join(sales.FIELDS)
    return {
        (1,): [
            header,
            "2025-01,a,5,x",
            "2025-01,a,5,x",
            '2025-01, a , 2.5 ,"12"", big"',
            "",
        ],
        (2,): [header],
        (3,): [
            header,
            "2025-01,a",
            "2025-02,b,1",
            "2025-02,b,1, ,extra",
            ' ,"","1,200",x',
            ",,0,",
        ],
    }


def _to_line_rows(files):
    """Flatten files into one table row per line. None marks a missing line and produces no row."""
    ids = itertools.count(1)
    return [
        (next(ids), *key, line_no, line)
        for key, lines in files.items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]
