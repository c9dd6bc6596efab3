"""Parse a natural-language question into a measure and filters.

Known phrases are consumed one type at a time. If anything other than stop words remains, the question
is rejected, so a requested filter is never silently ignored.
"""

import calendar
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from hirelake.functions.dates import shift_month
from hirelake.functions.titles import CATEGORIES, OTHER

DECLINED = "declined"
UNKNOWN_TERM = "unknown_term"
DEFAULT_TOP = 10

_JOBS = "(?:jobs?|postings?|positions?|roles?|openings?|vacancy|vacancies|ads?)"
_MENTIONS = r"(?:mention(?:s|ing|ed)?|requir(?:es?|ing)|us(?:es?|ing)|need(?:s|ing)?|(?:ask(?:s|ing)?|hiring) for|with)"
_COUNT = "how many|number of|count"
_MOST = "most(?: requested| popular| common| often)?"
_PAY = "(?:salary|salaries|pay|wages?)"
_STOP_WORDS = (
    rf"{_JOBS}|{_MENTIONS}|a|all|also|an|and|any|are|been|both|but|category|did|do|does|find|for|give|had|has"
    "|have|hiring|in|is|list|me|of|please|post|posted|published|show|that|the|there|total|want|was|were|what|which"
    "|written"
)
# Unsupported job filters that must not be mistaken for technologies.
_QUALIFIERS = "remote|hybrid|senior|junior|lead|student|graduate|open|closed|new|old|best|swedish|german|data|other"
_NUMBERS = "one two three four five six seven eight nine ten eleven twelve".split()
_MONTHS = [name.lower() for name in calendar.month_name[1:]]
_MONTH = rf"({'|'.join(_MONTHS)})(?: (20\d\d))?"
_ROLES = {
    "data_engineer": "(?:data|analytics) engineer(?:s|ing)?",
    "ai_engineer": "(?:ai|ml|machine learning) engineer(?:s|ing)?",
    "data_scientist": "data scien(?:tists?|ce)",
    "business_intelligence": "business intelligence|bi",
    "data_analyst": "data analysts?",
    OTHER: "category other|other category",
}
_GROUPS = {
    "employer": "employers?|company|companies|who",
    "technology": "technology|technologies|tools?|skills?",
    "job_category": "categories|(?:by|per|each) category",
    "language_guess": "languages|(?:by|per|each) language",
    "posted_month": "(?:by|per|each) month",
}


class UnsupportedQuestionError(ValueError):
    """Raised when a question cannot be answered. ``status`` is ``DECLINED`` or ``UNKNOWN_TERM``."""

    def __init__(self, reason: str, status: str = DECLINED):
        super().__init__(reason)
        self.status = status


@dataclass
class ParsedQuestion:
    """The measure and filters parsed from a question.

    ``measure`` is ``jobs``, ``newest``, ``count``, ``ingestion``, or ``count_by`` or ``count_of`` with a ``group``.
    ``terms`` holds conditions like ``("any", ["python", "sql"])``, using ``all``, ``any`` or ``none``. ``period`` is
    the publication date range, with an inclusive start and exclusive end.
    """

    measure: str = "jobs"
    group: str | None = None
    limit: int | None = None
    terms: list[tuple[str, list[str]]] = field(default_factory=list)
    categories: list[str] = field(default_factory=list)
    language: str | None = None
    period: tuple[date, date] | None = None
    with_pay: bool = False


class _QuestionScanner:
    """Scanner that tracks the unconsumed text of a question."""

    def __init__(self, text: str):
        self.text = f" {' '.join(text.split())} "

    def take(self, pattern: str) -> re.Match | None:
        """Consume the first whole-word match, leaving a ``|`` so the surrounding words cannot match as a phrase."""
        if match := re.search(rf"(?<= )(?:{pattern})(?= )", self.text):
            self.text = f"{self.text[: match.start()]}|{self.text[match.end() :]}"
        return match


def parse_question(
    question: str, term_by_spelling: Mapping[str, str], today: date
) -> ParsedQuestion:
    """Parse the entire question or raise ``UnsupportedQuestionError``.

    ``term_by_spelling`` maps each substring that names a technology to its canonical term.
    """
    text, terms = question.lower().replace("<", " < "), list(term_by_spelling.values())
    if re.search(
        rf"\b(average|mean|median|typical|highest|lowest|best|much)\b.*\b({_PAY}|paid|paying|earns?)\b",
        text,
    ):
        raise UnsupportedQuestionError(
            "Few postings state pay, in mixed currencies and periods, so there are no salary statistics. "
            "The disclosed ranges can be listed: ask which jobs disclose a salary."
        )
    for index, spelling in sorted(
        enumerate(term_by_spelling), key=lambda entry: -len(entry[1])
    ):
        text = re.sub(rf"(?<![\w<]){re.escape(spelling)}(?!\w)", f" <{index}> ", text)
    text = re.sub(r"[-_?!.\"'’]", " ", re.sub("n['’]t", " not", text)).replace(
        ",", " , "
    )
    scanner = _QuestionScanner(
        " ".join(
            str(_NUMBERS.index(word) + 1) if word in _NUMBERS else word
            for word in text.split()
        )
    )
    normalized_text = scanner.text

    if scanner.take("captures|snapshots|ingested|upload|uploaded"):
        while scanner.take(
            "captures|snapshots|files|raw|ingested|uploads?|uploaded|how many|when|latest|last"
        ):
            pass
        parsed = ParsedQuestion("ingestion")
    else:
        parsed = ParsedQuestion(
            terms=_parse_term_conditions(scanner, terms),
            categories=_parse_categories(scanner),
        )
        parsed.period = _parse_period(scanner, today)
        parsed.language = (
            match := scanner.take("(danish|english)(?: language)?")
        ) and match[1]
        disclosure_pattern = r"(?:disclos\w+|stat(?:es?|ing)|with|have|has)(?: an?)?"
        parsed.with_pay = bool(
            scanner.take(
                f"{disclosure_pattern} {_PAY}(?: ranges?)?|(?:{_PAY}|disclosed) ranges?"
            )
        )
        _parse_measure(scanner, parsed)

    if unparsed_words := [
        word
        for word in scanner.text.split()
        if not re.fullmatch(f"{_STOP_WORDS}|[|,]", word)
    ]:
        if unknown_terms := [
            word
            for word in unparsed_words
            if _is_in_term_position(word, normalized_text)
        ]:
            raise UnsupportedQuestionError(
                f"Tags cover only the dictionary, which lacks: {', '.join(unknown_terms)}.",
                UNKNOWN_TERM,
            )
        raise UnsupportedQuestionError(
            f"This part of the question was not understood: {' '.join(unparsed_words)}."
        )
    if parsed in (ParsedQuestion(), ParsedQuestion("count")) and not scanner.take(
        _JOBS
    ):
        raise UnsupportedQuestionError(
            "The question does not say what to list or count."
        )
    return parsed


def _parse_term_conditions(
    scanner: _QuestionScanner, terms: list[str]
) -> list[tuple[str, list[str]]]:
    conditions = []
    negation = rf"(?:not|no|without|neither|never)(?: {_MENTIONS})?(?: of)? "
    while match := scanner.take(
        rf"({negation})?(?:either )?(<\d+>(?: (?:, )?(?:,|and|or|nor) <\d+>)*)"
    ):
        operators = set(match[2].replace("nor", "or").split()) & {"and", "or"}
        if "and" in operators and (match[1] or "or" in operators):
            raise UnsupportedQuestionError(
                "It is unclear how the technologies are to be combined. Ask for all, any or none of them."
            )
        quantifier = "none" if match[1] else "any" if "or" in operators else "all"
        conditions.append(
            (quantifier, [terms[int(index)] for index in re.findall(r"\d+", match[2])])
        )
    return conditions


def _parse_categories(scanner: _QuestionScanner) -> list[str]:
    if scanner.take(f"(?:excluding|except|without)(?: the)?(?: category)? {OTHER}"):
        return _parse_categories(scanner) or [
            category for category in CATEGORIES if category != OTHER
        ]
    role_pattern = "|".join(_ROLES.values())
    match = scanner.take(f"(?:{role_pattern})(?: (?:,|and|or) (?:{role_pattern}))*")
    return [
        name
        for name, pattern in _ROLES.items()
        if match and re.search(rf"\b(?:{pattern})\b", match[0])
    ]


def _parse_period(scanner: _QuestionScanner, today: date) -> tuple[date, date] | None:
    def resolve_month(
        name: str, year: str | None, reference_date: date = today
    ) -> date:
        month = _MONTHS.index(name) + 1
        return date(
            int(year) if year else reference_date.year - (month > reference_date.month),
            month,
            1,
        )

    if match := scanner.take(
        r"(?:(?:over|during|from) )?(?:the )?(?:last|past|previous) (?:([1-9]\d?) months?|month)"
    ):
        return shift_month(today, -int(match[1] or 1)), shift_month(today, 0)
    if scanner.take("this month"):
        return shift_month(today, 0), shift_month(today, 1)
    if match := scanner.take(f"between {_MONTH} and {_MONTH}") or scanner.take(
        f"from {_MONTH} (?:to|through) {_MONTH}"
    ):
        end_month = resolve_month(match[3], match[4] or match[2])
        return resolve_month(match[1], match[2], end_month), shift_month(end_month, 1)
    if match := scanner.take(f"(?:in|of|during) {_MONTH}"):
        return resolve_month(*match.groups()), shift_month(
            resolve_month(*match.groups()), 1
        )
    if match := scanner.take(r"(?:in|of|during) (20\d\d)"):
        return date(int(match[1]), 1, 1), date(int(match[1]) + 1, 1, 1)
    return None


def _parse_measure(scanner: _QuestionScanner, parsed: ParsedQuestion) -> None:
    if newest_match := scanner.take(
        r"(?:(\d{1,6}) )?(?:newest|latest|most recent)(?: (\d{1,6}))?"
    ):
        parsed.measure, parsed.limit = "newest", int(
            newest_match[1] or newest_match[2] or DEFAULT_TOP
        )
        return
    for group, pattern in _GROUPS.items():
        if scanner.take(f"(?:{_COUNT}) (?:{pattern})"):
            parsed.measure, parsed.group = "count_of", group
            return
        if match := scanner.take(
            rf"(?:by |per |each )?(top )?(?:(\d{{1,6}}) )?({_MOST} )?(?:{pattern})"
        ):
            is_top = scanner.take(_MOST) or match[1] or match[3]
            parsed.measure, parsed.group = "count_by", group
            parsed.limit = (
                int(match[2]) if match[2] else DEFAULT_TOP if is_top else None
            )
            break
    if scanner.take(_COUNT) and not parsed.group:
        parsed.measure = "count"


def _is_in_term_position(word: str, question: str) -> bool:
    """Check whether an unknown word is used like a technology: after "mention", in a term list, or before "jobs"."""
    reserved_pattern = (
        r"or|nor|not?|neither|either|more|most|less|fewer|at|only|many|\d+|<\d+>"
    )
    if re.fullmatch(f"{_QUALIFIERS}|{_PAY}|{reserved_pattern}", word):
        return False
    term_list_prefix = (
        rf"{_MENTIONS} (?:both |either |neither )?(?:\S+ (?:,|and|or|nor) )*"
    )
    return bool(
        re.search(
            rf" {term_list_prefix}{re.escape(word)} | {re.escape(word)} {_JOBS} ",
            question,
        )
    )
