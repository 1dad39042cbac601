"""Generators for a small edge-case dataset. All personal data and corrupted text are synthetic.

The star schema tables satisfy their invariants; feeds and staging tables violate most of them. Keys are
skewed: one student, one school and one grade ID each account for about a third of their rows. IDs are
sparse and partly negative, so that they cross the operators' block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count, pairwise
from random import Random

from markbook.functions.dates import OPEN_END_DATE
from markbook.schemas import (
    COURSE_FEED,
    EXAM_TYPES,
    GRADE_FEED,
    SCHOOL_FEED,
    STUDENT_FEED,
    Feed,
)
from tests.support.rows import (
    Row,
    course,
    course_line,
    fact,
    grade_line,
    school,
    school_line,
    student_line,
    version,
)

TEXTS = [
    "Nice",
    "nice",
    " Nice ",
    "",
    "N\u00eemes",
    "Ni\u0302mes",
    'a, "b"',
    "\\N",
    "\U0001f600",
    "\uff5e",
    "x" * 1200,
]
NAMES = ["Anna", "anna ", "Ana", "Anne", "ÅNNA", "", "Ann\U0001f600"]
STUDENT_CODES = [
    "P1",
    "p1",
    " P1",
    "",
    "\U0001f600",
    "\uff5e",
    *(f"P{number}" for number in range(2, 30)),
]
SCHOOL_CODES = ["E1", "e1", "", "E,2", "\uff5e", "\U0001f600"]
COURSE_CODES = ["C1", "c1", "", "\U0001f600", "\uff5e"]
DAYS = [
    date.fromisoformat(day)
    for day in "2024-01-01 2024-02-29 2024-08-31 2024-09-01 2024-09-30 2024-10-01".split()
]
DAYS += [
    date.fromisoformat(day)
    for day in "2025-03-31 2025-04-01 2025-08-31 2025-09-01 2025-12-31".split()
]

EDGE_CASE_GRADES = [
    "9.96",
    "20.04",
    "12.35",
    " 15.95 ",
    "+7",
    "1e1",
    ".5",
    "16.",
    "-0.04",
    "0",
    "12",
    "12.0",
]
MALFORMED_VALUES = {
    "string": [None],
    "smallint": [None, "", "5.0", "32768", "1\n", "\u0663"],
    "bigint": [None, "", "1e3", "9223372036854775808", "\t1"],
    "double": [None, "", "NaN", "Infinity", "1e999", "12,5", "12d", "0x10"],
    "date": [
        None,
        "",
        "2026-1",
        "2026-02-30",
        "0000-01-01",
        " 2025-01-01",
        "2025-01-01T00",
    ],
}
OUT_OF_DOMAIN_VALUES = {
    "exam_type": "Quiz",
    "grade_value": "20.05",
    "attempt_number": "0",
    "gender": "X",
    "school_type": "",
}

_ID_STEP = 90_001


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate the rows of every table in a data directory, keyed by table name."""
    rng = Random(seed)
    students = list(_random_students(rng))
    facts = _random_facts(rng, students)
    existing_ids = [row["grade_id"] for row in facts]
    grade_files = [
        [_random_grade_line(rng, existing_ids) for _ in range(rng.randint(1, 25))]
        for _ in range(60)
    ]
    student_files = [
        _random_snapshot(rng, month)
        for month in (1, 3, 3, 4, 2, 6, 7, 7, 9, 10, 11, 12)
    ]
    school_files = [[_random_school_line(rng) for _ in range(5)] for _ in range(6)]
    course_files = [[_random_course_line(rng) for _ in range(4)] for _ in range(5)]
    csv_files = [_random_csv_file(rng, GRADE_FEED, lines) for lines in grade_files[:30]]
    csv_files += [_random_csv_file(rng, STUDENT_FEED, lines) for lines in student_files]
    tables = {
        "dim_school": _random_schools(rng),
        "dim_course": _random_courses(rng),
        "dim_student": students,
        "fact_grades": facts,
        "school_feed": _assign_shuffled_ids(
            rng, _inject_invalid_lines(rng, SCHOOL_FEED, school_files)
        ),
        "course_feed": _assign_shuffled_ids(
            rng, _inject_invalid_lines(rng, COURSE_FEED, course_files)
        ),
        "student_feed": _assign_shuffled_ids(
            rng, _inject_invalid_lines(rng, STUDENT_FEED, student_files)
        ),
        "grade_feed": _assign_shuffled_ids(
            rng, _inject_invalid_lines(rng, GRADE_FEED, grade_files)
        ),
        "csv_lines": _assign_shuffled_ids(
            rng, [*csv_files, [{"feed": "grades", "line": ""}], csv_files[0][:2]]
        ),
        "staged_students": _inject_nulls_and_duplicates(
            rng, [_random_staged_version(rng) for _ in range(150)]
        ),
        "staged_grades": _inject_nulls_and_duplicates(
            rng, [_random_staged_fact(rng, row) for row in facts[:150]]
        ),
    }
    # Add a long-inactive student who appears in no snapshot.
    tables["dim_student"].append(
        version(1, DAYS[0], student_code="gone", first_name="Long", last_name="Gone")
    )
    tables["fact_grades"].append(
        fact(2_000_001, exam_date_sk=20240831, course_sk=0, school_sk=0)
    )
    tables["staged_grades"] += [fact(None), fact(None)]
    return tables


def _skewed_choice(rng: Random, choices: Sequence) -> object:
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _random_schools(rng: Random) -> list[Row]:
    near_duplicates = [
        school(5 * index, school_code=code)
        for index, code in enumerate(SCHOOL_CODES[:2])
    ]
    private_schools = [
        school(
            5 * index,
            school_code=code,
            school_type="private",
            city=rng.choice(TEXTS),
            region=TEXTS[index % 4],
        )
        for index, code in enumerate([*SCHOOL_CODES[2:], "unused"], 2)
    ]
    return near_duplicates + private_schools


def _random_courses(rng: Random) -> list[Row]:
    active_courses = [
        course(
            key,
            course_code=code,
            subject_area=TEXTS[key % 2 * 3],
            credit_hours=rng.choice([-2, 0, 3, 32767]),
        )
        for key, code in enumerate(COURSE_CODES)
    ]
    return [
        *active_courses,
        course(8, subject_area="sat once"),
        course(9, subject_area="never sat"),
    ]


def _random_students(rng: Random) -> Iterator[Row]:
    surrogate_keys = count(-3 * _ID_STEP, _ID_STEP)
    for code in STUDENT_CODES:
        start_dates = sorted(
            [rng.choice(DAYS[:4]), *rng.choices(DAYS, k=rng.randint(0, 3))]
        )
        for valid_from, valid_to in pairwise([*start_dates, OPEN_END_DATE]):
            yield version(
                next(surrogate_keys),
                valid_from,
                valid_to,
                student_code=code,
                first_name=rng.choice(NAMES),
                last_name=rng.choice(["Li", "LI", "Lii", ""]),
                gender=rng.choice("FM"),
                birth_date=rng.choice([date(2000, 1, 1), date(2009, 2, 3)]),
                city=rng.choice([*TEXTS, "two\r\nlines\n"]),
                study_hours_per_week=rng.choice([-32768, -1, 2, 3, 5, 10, 11, 32767]),
            )


def _random_facts(rng: Random, students: Sequence[Row]) -> list[Row]:
    ids = iter(rng.sample(range(-2_000_000, 2_000_000), 1000))
    facts = [
        fact(
            next(ids),
            rng.choice([10, rng.randint(0, 200) / 10, rng.randint(80, 140) / 10]),
            student_sk=_skewed_choice(rng, students)["student_sk"],
            course_sk=rng.randrange(len(COURSE_CODES)),
            school_sk=5 * _skewed_choice(rng, range(len(SCHOOL_CODES))),
            exam_date_sk=int(f"{rng.choice(DAYS):%Y%m%d}"),
            exam_type=rng.choice(EXAM_TYPES),
            grade_letter=rng.choice("ABCDF"),
            attempt_number=rng.choice([1, 1, 1, 2, 3, 32767]),
            loaded_at=datetime(2025, 7, 1, tzinfo=UTC)
            + timedelta(rng.randint(-2, 2), microseconds=-(index % 2)),
        )
        for index in range(900)
    ]
    for row in facts[::3]:
        row["is_passing"] = row["grade_value"] > 10
    foreign_keys = {"student_sk": students[-1]["student_sk"], "school_sk": 0}
    outlier_facts = [fact(next(ids), 20, **foreign_keys) for _ in range(6)]
    return [*facts, *outlier_facts, fact(next(ids), course_sk=8, **foreign_keys)]


def _random_school_line(rng: Random) -> Row:
    return school_line(
        rng.choice([*SCHOOL_CODES[:4], "new", "NEW", "third"]),
        school_name=rng.choice(TEXTS),
    )


def _random_course_line(rng: Random) -> Row:
    code = rng.choice([*COURSE_CODES[:3], "new", "NEW"])
    return course_line(
        code,
        course_name=rng.choice(TEXTS),
        credit_hours=rng.choice([" 4 ", "+04", "-32768"]),
    )


def _random_snapshot(rng: Random, month: int) -> list[Row]:
    return [
        student_line(
            _skewed_choice(rng, [*STUDENT_CODES[:14], "new", "NEW", "newer"]),
            f"2026-{month:02d}-01",
            last_name=rng.choice(NAMES),
            city=rng.choice(TEXTS[:2] if rng.random() < 0.8 else TEXTS),
            study_hours_per_week=rng.choice(["5", "05", " +5 ", "-1"]),
        )
        for _ in range(rng.randint(10, 25))
    ]


def _random_grade_line(rng: Random, existing_ids: Sequence[int]) -> Row:
    grade_id = rng.choice(
        [7, rng.choice(existing_ids), rng.randint(-99, 99) * _ID_STEP]
    )
    return grade_line(
        rng.choice([f"{grade_id}", f" {grade_id:+012d} "]),
        rng.choice(EDGE_CASE_GRADES),
        student_code=_skewed_choice(
            rng, [*STUDENT_CODES[:10], "new", "newer", "never"]
        ),
        course_code=rng.choice([*COURSE_CODES[:3], "new"]),
        school_code=_skewed_choice(rng, [*SCHOOL_CODES[:4], "new"]),
        exam_date=rng.choice(
            [
                *map(str, DAYS[::3]),
                "2026-03-01",
                "2026-07-01",
                "2026-12-31",
                "2027-01-01",
            ]
        ),
        exam_type=rng.choice(EXAM_TYPES),
    )


def _inject_invalid_lines(
    rng: Random, feed: Feed, files: list[list[Row]]
) -> list[list[Row]]:
    """Return the files with a malformed or out-of-domain line appended to every third file."""
    malformed = [
        {name: text}
        for name, data_type in feed.fields.items()
        for text in MALFORMED_VALUES[data_type]
    ]
    out_of_domain = [
        {name: text}
        for name, text in OUT_OF_DOMAIN_VALUES.items()
        if name in feed.fields
    ] or malformed
    return [
        (
            lines
            if index % 3 != 2
            else [
                *lines,
                lines[0] | rng.choice(malformed if index % 2 else out_of_domain),
            ]
        )
        for index, lines in enumerate(files)
    ]


def _assign_shuffled_ids(rng: Random, files: Sequence[Sequence[Row]]) -> list[Row]:
    """Add ingestion metadata and shuffle the rows, so that neither line IDs nor row order reflect file order."""
    rows = []
    for file_id, (lines, id_block) in enumerate(
        zip(files, rng.sample(range(-99, 99), len(files)), strict=True)
    ):
        received_at = datetime(2026, 1, 1, tzinfo=UTC) + timedelta(
            15 * rng.randint(0, 12), microseconds=-(id_block % 2)
        )
        rows += [
            {
                "file_id": file_id - 2,
                "line_id": (100 * id_block + index) * _ID_STEP,
                "received_at": received_at,
                **line,
            }
            for index, line in enumerate(lines)
        ]
    return rng.sample(rows, len(rows))


def _random_csv_file(rng: Random, feed: Feed, lines: Iterable[Row]) -> list[Row]:
    def format_record(fields: Iterable[str]) -> str:
        quote_all = rng.random() < 0.3
        return ",".join(
            '"' + text.replace('"', '""') + '"' if quote_all or "," in text else text
            for text in fields
        )

    columns = rng.sample([*feed.fields, "extra"], len(feed.fields) + 1)
    header = format_record([columns[-1], *columns])
    body = [
        format_record(['shadowed "value', *(line.get(name, "") for name in columns)])
        for line in lines
    ]
    corrupt_variants = [
        [header.replace("student_code", "Student_Code"), *body],
        [header + ',"open', *body],
        [header, *body, body[0] + ",", '"closed"early' + "," * len(columns)],
        [header, *body, "," * len(columns)],
    ]
    csv_lines = rng.choice(corrupt_variants) if rng.random() < 0.5 else [header, *body]
    return [{"feed": feed.label, "line": line} for line in ["", *csv_lines, ""]]


def _random_staged_version(rng: Random) -> Row:
    start = rng.choice(DAYS)
    end = rng.choice(
        [
            start,
            start + timedelta(1),
            start + timedelta(30),
            rng.choice([*DAYS, OPEN_END_DATE]),
        ]
    )
    code = _skewed_choice(rng, STUDENT_CODES[:15])
    is_current = rng.random() < 0.2
    student_sk = rng.randint(-9, 150) * _ID_STEP
    return version(
        student_sk,
        start,
        end,
        student_code=code,
        city=rng.choice(TEXTS[:2]),
        is_current=is_current,
    )


def _random_staged_fact(rng: Random, base_row: Row) -> Row:
    violations = [
        {"grade_value": Decimal("20.1")},
        {"attempt_number": 0},
        {"exam_type": "final "},
        {"grade_letter": "E"},
        {"student_sk": 1, "school_sk": 1},
        {"course_sk": 7},
        {"exam_date_sk": 20250230},
    ]
    grade_id = rng.choice([7, base_row["grade_id"], rng.randint(0, 30)])
    return (
        base_row
        | {"grade_id": grade_id}
        | (rng.choice(violations) if rng.random() < 0.3 else {})
    )


def _inject_nulls_and_duplicates(rng: Random, rows: list[Row]) -> list[Row]:
    """Return the rows with random values set to null and exact duplicates appended."""
    rows_with_nulls = [
        {name: None if rng.random() < 0.03 else value for name, value in row.items()}
        for row in rows
    ]
    return rows_with_nulls + rng.choices(rows_with_nulls, k=30)
