"""Synthetic training examples: fake names, addresses and numbers inserted into real passages.

Each entity appears once in a cue phrase that identifies it, and again in neutral phrases. Non-PII
distractors appear only in neutral phrases, so a model must use its skip edges to distinguish them.
"""

import re
from random import Random

from starlens.llm.mentions import GIVEN_NAMES

# Context cues that identify the entity in the placeholder.
CUE_TEMPLATES = {
    "name": (
        "Mr. {}",
        "Mr {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Dr {}",
        "Prof. {}",
        "Herr {}",
        "Frau {}",
        "Monsieur {}",
        "Madame {}",
        "Señor {}",
        "Señora {}",
        "Dear {},",
        "Regards, {}.",
        "Sincerely, {}.",
        "Name: {}.",
        "Author: {}.",
        "Patient: {},",
        "Hi {},",
        "Hello {},",
        "Best regards,\n{}\n",
        "From: {}\n",
        "To: {}\n",
        "Cc: {},",
        "contact {}",
        "signed by {}",
        "written by {}",
        "My name is {}",
        "my name is {}.",
        "Ich heiße {}.",
        "Je m'appelle {}.",
        "Me llamo {}.",
    ),
    "address": ("{}", "{},", "lives at {}.", "Address: {}.", "send it to {}"),
    "number": (
        "Phone: {}",
        "Tel. {}",
        "call {}",
        "call me at {}.",
        "mobile {}",
        "SSN {}",
        "SSN: {}.",
        "passport {}",
        "passport number {}",
        "account number {}",
        "my number is {}.",
        "IBAN {}",
        "IBAN: {}.",
        "licence number {}",
        "license number {}",
        "phone {}.",
    ),
}
NEUTRAL_TEMPLATES = (
    "{}",
    "{}",
    "{},",
    "{}.",
    "({})",
    "{} said",
    "and {} was",
    "with {}",
    "is {}",
    "by {}",
)
NEUTRAL_TEMPLATES += (
    "Then {} left",
    "Later {}",
    "But {}",
    "When {} came,",
    "Yesterday {}",
)
# Hard negatives: phrases that resemble cues but contain no name.
NON_PII_PHRASES = (
    "Contact Us",
    "Contact Support",
    "Dear Customer,",
    "Dear Sir,",
    "Hello World",
)

# Components for generating synthetic names and addresses.
SYLLABLES = "ba ber ca do fa gar ka kov lin ma mül no pe ri son ta vic wa ya zo".split()
STREET_TEMPLATES = (
    "{number} {name} Street",
    "{number} {name} Road",
    "{number} {name} Avenue",
    "{number} {name} Lane",
    "{number} {name} Drive",
    "{number} {name} {name} Boulevard",
    "{number} {name} St",
    "{number} {name} Rd",
    "{number} {name} Ave",
    "{number} Rue {name}",
    "Calle {name} {number}",
    "{name} Straße {number}",
)
# In these templates, # is a placeholder for a digit.
PII_NUMBER_TEMPLATES = (
    "###-##-####",
    "###-###-####",
    "###.###.####",
    "###-####",
    "C########",
    9 * "#",
)
PII_NUMBER_TEMPLATES += ("DE" + 20 * "#",)
NON_PII_NUMBER_TEMPLATES = ("#", "##", "###", "19##", "20##-##-##", "#.#", "#.#.#")
NON_PII_NUMBER_TEMPLATES += tuple(digits * "#" for digits in (7, 9, 10, 16))
NON_PII_NAME_TEMPLATES = (
    "{}",
    "{}",
    "{} {}",
    "The {}",
    "{} University",
    "New {}",
    "{} {} Inc",
    "{:.1}. {}",
)

_REPEAT_COUNTS = (0, 0, 0, 1, 1, 2, 3, 8)
_FILLER_WORDS = ["It ", "is ", "what ", "they ", "saw. "]

Span = tuple[str, int, int]
# (template, mention, entity kind). The kind is None for distractors.
Phrase = tuple[str, str, str | None]


class SyntheticExampleGenerator:
    """Generates one annotated text, deterministically for a given seed and passage."""

    def __init__(self, seed: int):
        self._random = Random(seed)

    def plant(self, passage: str) -> tuple[str, list[Span]]:
        """Insert synthetic entities and return the text and spans. Original words count as non-PII."""
        words = re.findall(r"\S+\s*", f"{passage} ") or _FILLER_WORDS
        phrases = self._phrases()
        words = words * (1 + 2 * len(phrases) // len(words))
        insertions = dict(zip(self._places(words), phrases))
        text, spans = "", []
        for position, word in enumerate(words):
            if position in insertions:
                template, mention, kind = insertions[position]
                start = len(text) + template.index("{}")
                spans += [(kind, start, start + len(mention))] if kind else []
                text += f"{template.format(mention)} "
                # The next word no longer starts a sentence unless the inserted phrase ends one.
                word = word if template.endswith(".") else word.lower()
            text += word
        return text, spans

    def _phrases(self) -> list[Phrase]:
        factories = [self._entity] * self._random.randint(0, 3)
        factories += [self._decoy] * self._random.randint(0, 2)
        return [phrase for factory in factories for phrase in factory()]

    def _places(self, words: list[str]) -> list[int]:
        """Return all word positions in random order, biased to put sentence starts first."""
        sentence_starts = [True, *(word.rstrip().endswith(".") for word in words)]
        sort_keys = [
            self._random.random() / (6 if is_start else 1)
            for is_start in sentence_starts
        ]
        return sorted(range(len(words)), key=sort_keys.__getitem__)

    def _entity(self) -> list[Phrase]:
        choose = self._random.choice
        kind = choose(["name", "name", "name", "address", "number"])
        template = choose(CUE_TEMPLATES[kind])
        if kind == "name":
            given = choose([choose(GIVEN_NAMES), self._name(), self._name()])
            family = self._name()
            middle_initial = choose(["", "", "", f" {self._name()[0]}."])
            mention = choose([f"{given}{middle_initial} {family}"] * 2 + [family])
            variants = [
                mention,
                mention.split()[0],
                family,
                family,
                family,
                family.upper(),
            ]
            template = (
                choose([template, *NEUTRAL_TEMPLATES])
                if mention.split()[0] in GIVEN_NAMES
                else template
            )
            if mention != family and self._random.random() < 0.15:
                return self._mailbox_owner(given, family)
        elif kind == "address":
            mention = choose(STREET_TEMPLATES).format(
                number=self._random.randint(1, 2000), name=self._name()
            )
            variants = [mention]
        else:
            mention = self._number(PII_NUMBER_TEMPLATES)
            variants = [mention, mention.replace("-", "")]
        repeats = [
            (choose(NEUTRAL_TEMPLATES), choose(variants), kind)
            for _ in range(choose(_REPEAT_COUNTS))
        ]
        return [(template, mention, kind), *repeats]

    def _mailbox_owner(self, given: str, family: str) -> list[Phrase]:
        """Generate name mentions whose only cue is a matching email address."""
        choose = self._random.choice
        email = f"{given}{choose('._')}{family}@example.com".lower()
        names = [
            choose([f"{given} {family}", given, family])
            for _ in range(1 + choose(_REPEAT_COUNTS))
        ]
        return [
            ("{}", email, None),
            *((choose(NEUTRAL_TEMPLATES), name, "name") for name in names),
        ]

    def _decoy(self) -> list[Phrase]:
        choose, name = self._random.choice, self._name()
        candidates = [
            choose(NON_PII_NAME_TEMPLATES).format(name, self._name()),
            self._number(NON_PII_NUMBER_TEMPLATES),
        ]
        distractor = choose([*candidates, candidates[0], candidates[0].upper()])
        if self._random.random() < 0.1:
            return [("{}", choose(NON_PII_PHRASES), None)]
        if self._random.random() < 0.1:
            return [
                (
                    "{}",
                    choose([" ", " ", ", ", ". "]).join([name] * choose([3, 8])),
                    None,
                )
            ]
        return [
            (choose(NEUTRAL_TEMPLATES), distractor, None)
            for _ in range(1 + choose(_REPEAT_COUNTS))
        ]

    def _name(self) -> str:
        return "".join(
            self._random.choices(SYLLABLES, k=self._random.randint(3, 4))
        ).capitalize()

    def _number(self, templates: tuple[str, ...]) -> str:
        return re.sub(
            "#",
            lambda _: str(self._random.randrange(10)),
            self._random.choice(templates),
        )
