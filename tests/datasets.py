"""Test data builders. All postings, employers and malformed files are synthetic."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hirelake.functions.dates import utc_datetime
from hirelake.sources.dataset import SCHEMAS
from hirelake.sources.feeds import FEEDS, PORTAL

START = utc_datetime(2026, 3, 9, 12)

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_COLUMNS = {
    name: [column.split() for column in schema.split(", ")]
    for name, schema in SCHEMAS.items()
} | {
    feed.bronze_name: [
        (column.name, column.dataType.simpleString()) for column in feed.bronze_schema
    ]
    for feed in FEEDS
}


def arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _TYPES[dtype]) for column, dtype in _COLUMNS[name]]),
    )


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def write_dataset(dataset_dir, **tables):
    """Write each table as Parquet and return the dataset directory. Omitted tables are written empty."""
    Path(dataset_dir).mkdir(parents=True, exist_ok=True)
    for name in _COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{dataset_dir}/{name}.parquet"
        )
    return str(dataset_dir)


def write_snapshot(path, content):
    """Write a snapshot file and return its path. Strings are written verbatim, other content as JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=2),
        encoding="utf-8",
    )
    return path


def make_record(key, **fields):
    """Build a raw posting in the portal scraper's output format."""
    defaults = {
        "title": "Data Engineer",
        "company": "Northwind",
        "description": "Python",
        "date": "9 March 2026",
    }
    return {"portal_job_id": key, **defaults, **fields}


def make_capture(key, day=0, uploaded=None, **fields):
    """Build a portal Bronze row. Snapshot ``day`` and ``uploaded`` (default: ``day``) are days after ``START``."""
    lineage = {
        "source_platform": "portal",
        "source_file": f"/landing/portal/scan_{START + timedelta(days=day):%Y-%m-%d}.json",
        "file_modification_time": START
        + timedelta(days=day if uploaded is None else uploaded),
    }
    return make_record(key) | lineage | fields


def make_network_capture(key, day=0, text="Data Engineer\nNorthwind\nAarhus", **fields):
    """Build a Bronze row for the network source."""
    return {
        "job_id": key,
        "card_text": text,
        "source_platform": "network",
        "source_file": f"/landing/network/scan_{START + timedelta(days=day):%Y-%m-%d}.json",
        "file_modification_time": START + timedelta(days=day),
        **fields,
    }


def captures(spark, *rows):
    """Return a DataFrame of portal rows mapped to the canonical schema."""
    return PORTAL.canonical(table(spark, PORTAL.bronze_name, rows))


def term_rows(patterns):
    return [
        {"canonical_term": term, "match_pattern": pattern}
        for term, pattern in patterns.items()
    ]


def terms(spark, **patterns):
    return table(spark, "technology_terms", term_rows(patterns))


_TITLES = [
    *["Data Engineer", "DATA ENGINEER ", "Senior\tData Scientist", "BI Developer"] * 3,
    *[
        "Data  Engineer",
        "Data\N{NO-BREAK SPACE}Analyst",
        "ML engineer",
        "Data Analyst 🚀",
        "Dataø Lead",
        "øbi",
    ],
    *["Data Product  Manager", "Chef", "", None],
]
_EMPLOYERS = [
    *["Northwind Trading A/S", "northwind  trading a/s"] * 4,
    *[
        "Northwind Tradin",
        "Northwnd Tradin ApS",
        "Sørby Værft 🚢",
        "Sørby Værft 🚀",
        "Acme",
        "Acne",
        " ",
        "",
        None,
    ],
]
_ORIGINS = [
    "www.A.example (Crawler)",
    "WWW.a.example",
    "a.example () (x) (y)",
    "b (",
    "",
    None,
]
_SENTENCES = [
    *[
        "We use Python and Databricks.",
        "PySpark, python3 and TarnQL.",
        "Agent wharf, z++ and knot.orb",
        "Pythonø",
    ],
    *[
        "Pay: DKK 500.000,00---700.000,5.",
        "$90k–$120K a year",
        "60,000 to 50,000 EUR",
        "40000 £ — 50000 GBP",
    ],
    *[
        "EUR 1-2 USD",
        "7 NOK - 9 SEK",
        "Revenue of DKK 4 billion",
        "45.000-50.000 kr.",
        "æøÆØæ",
        "æøÆØæ øl",
        "\n",
        "",
    ],
]
_PATTERNS = {
    "python": r"\bpython3?\b",
    "databricks": r"\bdata ?bricks\b",
    "spark": r"\b(py)?spark\b",
    "tarnql": r"\btarnql\b|\btql\b",
    "agent_wharf": r"\bagent\s?wharf\b",
    "agent": r"\bagent\b",
    "z_plus_plus": r"\bz\+\+",
    "dot_orb": r"\.orb\b",
    "revenue": r"\brevenue[\s-]of\b",
    "yearly": r"\bper annum\b|\byears?\b",
    "unused": r"\bcobol\b",
}
_DICTIONARY_LINES = [
    *[
        "canonical_term,match_pattern",
        r"python,\bpython\b",
        r'spark,"\b(py){0,1}spark\b"',
        r"revenue,\brevenue\b",
    ],
    *[
        "",
        "  ",
        "twice,a",
        "twice,b",
        ",x",
        "x,",
        "open,(",
        "one field",
        "a,b,c",
        '"unclosed,x',
        r"agent,\bagent\b",
    ],
]


def make_edge_case_tables(seed=0):
    """Generate low-cardinality tables with frequent ties, nulls, blanks and duplicates, plus one hot posting key."""
    rng = random.Random(seed)

    def make_lineage(platform):
        day = date(2025, 9, 1) + timedelta(
            days=rng.choice([0, 30, 31, 62, 200, 280, 316, 317, 318, 355, 360])
        )
        name = rng.choice(
            [f"scan_{day}_a", f"scan_{day}_b", f"scan_{day} 2020-01-01"] * 4
            + ["latest", "2026-02-30"]
        )
        delay = timedelta(
            hours=rng.choice([0, 0, 10, 26, 50, 72, 900]),
            microseconds=rng.choice([0, 0, 1]),
        )
        return {
            "source_platform": platform,
            "source_file": f"/landing/{platform}/{name}.json",
            "file_modification_time": utc_datetime(day.year, day.month, day.day)
            + delay,
        }

    def make_job_id():
        return rng.choice(
            [
                "hot",
                "hot",
                "hot",
                None,
                rng.choice(["", " 1"]),
                *[str(rng.randrange(250))] * 5,
            ]
        )

    def make_description():
        return (
            None
            if rng.random() < 0.1
            else " ".join(rng.choices(_SENTENCES, k=rng.choice([1, 3, 5])))
        )

    def make_posting():
        day = date(2026, 8, 31) - timedelta(
            days=rng.choice([0, 14, 31, 45, 61, 91, 92, 120, 134, 300, 9000, -400])
        )
        date_str = f"{day.day} {day:%B %Y}"
        return {
            "id": rng.choice(["1", None]),
            "title": rng.choice(_TITLES),
            "company": rng.choice(_EMPLOYERS),
            "description": make_description(),
            "url": rng.choice(
                [
                    None,
                    "/?x",
                    *(
                        f"https://a.example/{rng.randrange(90)}{suffix}"
                        for suffix in ("", "/#x")
                    ),
                ]
            ),
            "source": rng.choice(_ORIGINS),
            "date": rng.choice(
                [date_str] * 12
                + [
                    date_str.upper(),
                    f" {date_str}",
                    "31 April 2026",
                    "3 Aug 2026",
                    None,
                ]
            ),
            "location": rng.choice(["Aarhus", "Aarhus", " aarhus", "Remote", "", None]),
            "level": rng.choice(["Senior", " senior ", "", None]),
            "portal_job_id": make_job_id(),
        }

    def make_result_card():
        lines = [
            rng.choice(_TITLES[:-1]),
            rng.choice([*_EMPLOYERS[:-1], "Elsewhere"]),
            "Aarhus",
            "New",
        ]
        text = rng.choice([None, lines[0], *["\n".join(lines)] * 8])
        return {
            "category": "data",
            "card_text": text,
            "job_id": make_job_id(),
            "description": make_description(),
        }

    def make_landing_file(index):
        platform, record_factory = rng.choice(
            [
                ("portal", make_posting),
                ("portal", make_posting),
                ("network", make_result_card),
            ]
        )
        extra_fields = [
            {},
            {"id": 7},
            {"rank": 1},
            {"rank": 1.5},
            {"mixed": True},
            {"mixed": [1]},
            {"never": None},
        ]
        records = [
            record_factory()
            | rng.choice([*extra_fields, {"tags": []}, {"Title": {"a": 1}}])
            for _ in range(4)
        ]
        valid_json = json.dumps(
            records + records[:1],
            indent=rng.choice([None, 2]),
            ensure_ascii=index % 2 == 0,
        )
        invalid_payloads = [
            json.dumps(records[0]),
            "[]",
            " \n",
            valid_json[:-9],
            "<html></html>",
            "[1]",
            valid_json + "]",
            "[null]",
        ]
        base_path = make_lineage(platform)["source_file"]
        return {
            "source_platform": platform,
            "source_file": (
                base_path
                if index == 20
                else base_path.replace(".json", f" %{index}.json")
            ),
            "file_modification_time": utc_datetime(2026, 8, 31)
            + timedelta(days=rng.choice([-60, 0, 1, 3, 5])),
            "content": (
                invalid_payloads[index % len(invalid_payloads)]
                if index < 16
                else valid_json
            ),
        }

    portal_rows = [make_posting() | make_lineage("portal") for _ in range(900)]
    network_rows = [make_result_card() | make_lineage("network") for _ in range(200)]
    landing_files = [make_landing_file(index) for index in range(45)]
    staged_paths = {
        row["source_file"].replace("/landing", "/staging")
        for row in portal_rows[:9] + landing_files[:9]
    } | {
        f"/staging/{name}"
        for name in (
            "portal/new.json",
            "portal/æ.json",
            "campus/.json",
            "a/b/c.json",
            "a/b.JSON",
        )
    }
    reviews = [
        {
            "review_id": review_id,
            "portal_job_id": make_job_id(),
            "reviewed_at": rng.choice(
                [
                    utc_datetime(2026, 1, 1),
                    utc_datetime(2026, 5, 1),
                    utc_datetime(2026, 6, 1),
                ]
            ),
            "language_label": rng.choice(["danish", "english", "Danish", None]),
            "role_label": rng.choice(["data_engineer", "irrelevant", "", None]),
            "states_pay": rng.choice([True, False, None]),
        }
        for review_id in range(400)
    ]
    rates = [
        {
            "currency": currency,
            "rate_date": day,
            "dkk_per_unit": rng.choice([7.4, 7.5, 8.1, 0.0, None, float("nan")]),
        }
        for currency in ("EUR", "USD", "GBP")
        for day in (date(2026, 1, 1) + timedelta(days=15 * step) for step in range(15))
    ]
    edge_case_paths = {
        f"/staging/portal/{prefix}2026-03-09.json"
        for prefix in ("_", ".", "[a] {b} 5% +#", "a/")
    } | {"/elsewhere"}
    payloads = [
        "",
        "\ufeff[]",
        "[{}]",
        "[][]",
        *(file["content"] for file in landing_files[3:]),
    ]
    staged_contents = zip(sorted(staged_paths | edge_case_paths), payloads)
    return {
        "staged_contents": [
            {"staged_path": path, "content": content}
            for path, content in staged_contents
        ],
        "portal_captures": portal_rows + portal_rows[:40],
        "network_captures": network_rows + network_rows[:10],
        "landing_files": landing_files,
        "staged_files": [
            {"staged_path": path, "size_bytes": 0, "modified_at": START}
            for path in sorted(staged_paths)
        ],
        "posting_reviews": reviews,
        "technology_terms": term_rows(_PATTERNS),
        "dictionary_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(_DICTIONARY_LINES, 1)
        ],
        "exchange_rates": rates,
    }
