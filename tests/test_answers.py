"""Tests for natural-language questions against hand-computed answers. The postings and questions are synthetic."""

import json
from datetime import date

import pytest

from hirelake.plans import answers
from hirelake.plans.reading import (
    DECLINED,
    UNKNOWN_TERM,
    UnsupportedQuestionError,
    parse_question,
)
from tests.comparing import rows
from tests.datasets import make_capture, captures, terms

DANISH = "æø" * 5
POSTINGS = [
    make_capture("1", company="Acme", description="Python", date="1 July 2026"),
    make_capture(
        "2",
        company="Acme",
        description="Python, Databricks. €1-2",
        date="31 July 2026",
        title="Data Scientist",
    ),
    make_capture(
        "3", company="Borg", description=f"Data bricks {DANISH}", date="1 May 2026"
    ),
    make_capture(
        "4",
        company="Borg",
        description=DANISH,
        date="30 April 2026",
        title="Data Steward",
    ),
    make_capture(
        "5", company=None, description=f"C++ Python {DANISH}", date="1 August 2026"
    ),
    make_capture("6", company="Borg", description=None, date=None),
]
ANSWERS = {
    "How many Python jobs are there?": [(3,)],
    "HOW MANY JOBS": [(6,)],
    "How many jobs are there, excluding category 'other'?": [(5,)],
    "How many jobs are in category 'other'?": [(1,)],
    "How many c_plus_plus jobs are there?": [(1,)],
    "How many employers posted jobs between May and July?": [(2,)],
    "How many Danish jobs per month in 2026?": [
        (date(2026, month, 1), 1) for month in (4, 5, 8)
    ],
    "Which jobs do not mention Python?": "346",
    "Which jobs mention neither Python nor Databricks?": "46",
    "Which jobs mention Python or Databricks?": "1235",
    "Which jobs mention both Python and data bricks?": "2",
    "Which jobs require Python but don't mention C++?": "12",
    "Which Danish-language jobs do not mention Python?": "34",
    "Which data scientist or data analyst jobs of July 2026 disclose a salary?": "2",
    "Show me the two newest English jobs": "12",
    "Which companies are hiring for Python?": [("Acme", 2), (None, 1)],
    "Which companies posted data engineer jobs mentioning Python in July?": [
        ("Acme", 1)
    ],
    "Top employers in the last 3 months": [("Acme", 2), ("Borg", 1)],
    "Top 1 employers in the last 3 months": [("Acme", 2)],
    "Top employers in July": [("Acme", 2)],
    "Top employers in July 2025": [],
    "Which 2 tools are most requested of data engineers?": [
        ("c_plus_plus", 1),
        ("python", 2),
    ],
}


@pytest.mark.parametrize(
    ("question", "status", "reason"),
    [
        ("Which jobs mention Cobol?", UNKNOWN_TERM, "cobol"),
        ("Which jobs mention Python or Cobol?", UNKNOWN_TERM, "cobol"),
        ("How many Fortran jobs are there?", UNKNOWN_TERM, "fortran"),
        ("What is the average salary?", DECLINED, "ranges can be listed"),
        ("How much do Python jobs pay?", DECLINED, "ranges can be listed"),
        ("Will it rain?", DECLINED, "rain"),
        ("", DECLINED, "what to list"),
        ("How many Python jobs are in Aarhus?", DECLINED, "aarhus"),
        ("How many remote jobs are there?", DECLINED, "remote"),
        ("Which jobs are not in Danish?", DECLINED, "not"),
        ("Which jobs are in Danish or mention Python?", DECLINED, "or"),
        ("Which jobs mention Python and SQL or dbt?", DECLINED, "unclear"),
        ("Which jobs do not mention Python and SQL?", DECLINED, "unclear"),
        ("Which employers posted 5 jobs?", DECLINED, "5"),
        ("Which employers posted 5 Python jobs?", DECLINED, "5"),
        ("Which tools does each employer want?", DECLINED, "tools"),
        ("Top employers in June and in July", DECLINED, "july"),
        ("Top employers in the last 3 weeks", DECLINED, "weeks"),
        ("How many snapshots were ingested in July?", DECLINED, "july"),
    ],
)
def test_rejects_questions_that_cannot_be_fully_parsed(question, status, reason):
    with pytest.raises(UnsupportedQuestionError, match=reason) as exc_info:
        parse_question(
            question, {term: term for term in ("python", "sql", "dbt")}, answers.TODAY
        )
    assert exc_info.value.status == status
