"""A small synthetic catalogue made up mostly of edge-case values.

All data is generated for the tests, including the deliberately corrupted dump lines.
"""

from datetime import datetime, timedelta, timezone
from random import Random

from starlens.schemas import staged
from tests.tables import dump_lines

TEXTS = [
    None,
    "",
    " ",
    "\\N",
    'a "b"',
    "tab\there",
    "two\nlines",
    "cr\r",
    "back\\",
    "é",
    "é",
]
TEXTS += ["\U0001f3ac", "Ａ", "it's", "x" * 600]
NAMES = [
    *TEXTS,
    "Ilvane Dorrowick",
    "Ilvane Dorrowick",
    "ILVANE DORROWICK",
    "Twin",
    "Twin",
    None,
]
TYPES = [
    *["movie"] * 8,
    *["tvSeries"] * 3,
    "tvEpisode",
    "short",
    "Movie",
    "Film",
    "",
    None,
]
GENRES = [
    *["Action", "Comedy,Action", "Drama,Drama"] * 3,
    None,
    "",
    ",Drama",
    "Drama,",
    " Action",
]
GENRES += ["a,b,c,d", "g" * 51, "\U0001f3ac", "Ａ"]
YEARS = [None, 1888, 1899, 1900, 1990, 1999, 2000, 2010, 2019, 2019, 2019, 2020, 2026]
RATINGS = [None, 1.0, 6.0, 6.1, 6.5, 6.5, 6.6, 6.7, 6.8, 7.0, 9.9, 10.0]
VOTES = [None, -1, 0, 500, 5000, *[5001] * 5, 49_999, 50_000, 50_001, 2**31 - 1]
CATEGORIES = [
    *["director", "actor"] * 4,
    "actress",
    "writer",
    "Director",
    "\\N",
    "",
    None,
]
ROLE_TEXTS = [
    *[None] * 6,
    "",
    "\\N",
    "<<NULL>>",
    "a",
    "a|b",
    "b|c",
    "c",
    "j" * 301,
    "c" * 501,
]
LANGUAGES = [None, "en", "en", "EN", "no", "l" * 51]

# Raw field values that exercise the dump parser: boundary and out-of-range numbers, flags and escapes.
RAW_FIELDS = [
    "",
    " ",
    "\\N",
    "\\\\N",
    " \\N",
    "0",
    "1",
    " 1 ",
    "01",
    "+7",
    "-7",
    "7.",
    ".7",
    "1e1",
]
RAW_FIELDS += [
    "2",
    "true",
    "7.25",
    "-7.249",
    "99.94",
    "99.95",
    "2147483648",
    "٣",
    "1\r",
    "1\\",
]
RAW_FIELDS += [
    "\\1",
    "\\\\1",
    "1\\n",
    "\\t\\\\t\\\\\\t",
    "\\b\\f\\r\\v\\q",
    '"open',
    "\\é",
]


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all input tables. Only the key constraints are guaranteed to hold."""
    rng = Random(seed)
    title_ids = [f"tx{i}" for i in range(70)] + ["", "TX1", "same"]
    person_ids = [f"nx{i}" for i in range(25)] + ["", "\\N", "same"]
    rows = _generate_staged_rows(rng, title_ids, person_ids)
    rows["dump_lines"] = _generate_dump_lines(
        rng, title_ids[40:] + ["late"], person_ids[:12] + ["late"]
    )
    rows["rating_updates"] = _generate_rating_updates(rng, title_ids)
    rows["next_dump_lines"] = _generate_dump_lines(
        rng, title_ids[25:55] + ["never"], person_ids[8:22]
    )
    return rows


def _generate_dump_lines(
    rng: Random, title_ids: list[str], person_ids: list[str]
) -> list[tuple]:
    staged_rows = _generate_staged_rows(rng, title_ids, person_ids)
    files = {"unlisted": ["a\tb"], "crew-empty": []}
    for dataset, table in staged.DATASETS.items():
        files[f"{dataset}-sound"] = [
            _to_tsv_line(row) for row in staged_rows[table.name]
        ]
        rows_to_corrupt = rng.choices(staged_rows[table.name][-8:], k=40)
        files[f"{dataset}-damaged"] = [
            *(_to_corrupted_line(rng, row) for row in rows_to_corrupt),
            "",
            "header",
        ]
    return dump_lines(files)


def _generate_staged_rows(
    rng: Random, title_ids: list[str], person_ids: list[str]
) -> dict[str, list]:
    choice = rng.choice
    title_refs = sorted({*title_ids, "late", "never"})
    person_refs = [
        *person_ids[:5] * 8,
        *person_ids[:-6],
        *person_ids[-3:],
        "late",
        "never",
        None,
    ]
    mostly_false = [False, False, True, None]
    mostly_true = [True, True, False, None]

    def generate_id_list(ids: list) -> str | None:
        return choice(
            [None, ",".join(x or "" for x in rng.choices(ids, k=rng.randrange(4)))]
        )

    titles = [
        (
            t,
            choice(TYPES),
            "The Velmoran Tides" if t in title_ids[:2] else choice(TEXTS),
            choice(TEXTS),
        )
        + (
            choice(mostly_false),
            choice(YEARS),
            choice(YEARS),
            choice([None, 0, 7, 90, 2**31 - 1]),
            choice(GENRES),
        )
        for t in title_ids
    ]
    people = [
        (
            p,
            "Ilvane Dorrowick" if p == person_ids[0] else choice(NAMES),
            choice(YEARS),
            choice(YEARS),
        )
        + (choice([*GENRES, "p" * 101]), generate_id_list(title_refs))
        for p in person_ids
    ]
    credits = [
        (
            t,
            n,
            choice(person_refs),
            choice(CATEGORIES),
            choice(ROLE_TEXTS),
            choice(ROLE_TEXTS),
        )
        for t in title_refs
        for n in range(rng.randrange(14))
    ]
    akas = [
        (
            t,
            n,
            choice(TEXTS),
            choice([None, "NA", "na", ""]),
            choice(LANGUAGES),
            None,
            "",
            choice(mostly_true),
        )
        for t in title_refs
        for n in range(rng.randrange(5))
    ]
    parent_ids = [*title_ids[:2] * 20, *title_refs, "p" * 16]
    return {
        "title_basics_import": titles,
        "name_basics_import": people,
        "crew_import": [
            (t, generate_id_list(person_refs), generate_id_list(person_refs))
            for t in title_refs
        ],
        "akas": akas + rng.choices(akas, k=15),
        "episode": [
            (t, choice(parent_ids), choice([None, 0, 1, 1, 3]), 1)
            for t in title_refs[::2]
        ],
        "ratings": [
            (t, choice(RATINGS), choice(VOTES))
            for t in title_refs
            if rng.random() < 0.9
        ],
        "title_principals": credits + rng.choices(credits, k=40),
    }


def _generate_rating_updates(rng: Random, title_ids: list[str]) -> list[tuple]:
    choice = rng.choice
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    updates = []
    for update_id in range(150):
        dumped_at = start + timedelta(hours=choice([0, 12, 23, 24, 47]))
        received_at = dumped_at + timedelta(
            seconds=choice([0, 86_400, 86_400.000001, 900_000])
        )
        tconst = choice([*title_ids[:50], "never"])
        updates.append(
            (update_id, tconst, choice(RATINGS), choice(VOTES), dumped_at, received_at)
        )
    updates += rng.choices(updates, k=30)
    rng.shuffle(updates)
    return updates


def _to_tsv_line(row: tuple) -> str:
    escapes = str.maketrans({"\\": "\\\\", "\t": "\\t", "\n": "\\n"})
    values = (int(value) if isinstance(value, bool) else value for value in row)
    return "\t".join(
        "\\N" if value is None else str(value).translate(escapes) for value in values
    )


def _to_corrupted_line(rng: Random, row: tuple) -> str:
    fields = _to_tsv_line(row).split("\t")
    index = rng.randrange(len(fields) + 1)
    fields[index : index + 1] = [rng.choice(RAW_FIELDS)] if rng.random() < 0.9 else []
    return "\t".join(fields)
