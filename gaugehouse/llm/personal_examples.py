"""Synthetic labelled training texts for users who have no annotated PII of their own.

All people, addresses and numbers are fictitious and come from a seeded random generator.
"""

import re
from random import Random

from gaugehouse.llm.crf import Span

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice David Elizabeth Emily James Jane Jennifer John Linda Mary Michael Robert Sarah William
    Anna Hans Julia Peter Thomas Claire Jean Marie Pierre Sophie Carlos Carmen José Juan Laura Maria
""".split()
TITLES = "Mr. Mrs. Ms. Dr. Prof. Herr Frau Madame Señor".split()
# Common words in the same languages.
COMMON_WORDS = """
    a and are as at be by for from in is it of on that the this to was with
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()
# Sentence templates that introduce a person, contain other PII, or only resemble PII.
INTRO_TEMPLATES = (
    "My name is {person}.",
    "Dear {person},",
    "Please contact {person} about this.",
    "Signed, {person}",
    "Name: {person}",
    "It was written by {person} in {year}.",
    "{person} said that {prose}",
    "{words} {common_person} {prose}",
    "{title} {surname} {prose}",
    "{words} {title} {surname}, {prose}",
    "{words} {title} {surname} {prose}",
    "{words} {title} {surname}.",
    "{words} {title} {person}.",
    "Mein Name ist {person}.",
    "Je m'appelle {person}.",
    "Me llamo {person}.",
)
DETAIL_TEMPLATES = (
    "She lives at {address}.",
    "Send it to {address}, {place}.",
    "{words} {address} {prose}",
    "Call {local_phone} today.",
    "Phone: {local_phone}",
    "{words} {local_phone} {prose}",
    "{words} {local_phone}, {thing} {prose}",
    "SSN: {national_id}",
    "{words} {national_id} {prose}",
    "{words} {national_id}.",
)
HARD_NEGATIVE_TEMPLATES = (
    "The city of {place} has {number} schools.",
    "We flew to {place} in {year}.",
    "It is sold at {place} and at {thing}.",
    "Send it to {place}.",
    "{stutter} {prose}",
    "{place} Inc. sold {number} units on {date}.",
    "See page {number} of the {place} {thing} Report.",
    "{words} {number} {prose}",
    "{words} {number} {thing} {prose}",
    "{words} {date} {prose}",
    "{words} {thing} {prose}",
    "{words} {thing} {thing} {prose}",
    "{place} {place} {place} {place} {prose}",
    "{thing}. {thing}. {thing}, {prose}",
    "{words} {street_word} {prose}",
    "{words}{sign} {thing}{sign} {thing}{sign} {words}{sign}",
    "Please contact us about this.",
    "Dear customers,",
    "The {thing} Public License, Version {number}.",
)
_PLACEHOLDER_LABELS = dict.fromkeys(
    ("person", "common_person", "bystander", "surname"), "name"
) | {kind: kind for kind in ("address", "local_phone", "national_id")}
_SYLLABLES = [
    onset + rime
    for onset in "bdfghklmnprstvw"
    for rime in "a e i o u an er in on".split()
]


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    """Generate a labelled text in which a surname and a place may also appear without context."""

    def random_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    def random_phrase() -> str:
        count = rng.randint(1, 4)
        words = (
            rng.choice([random_word(), rng.choice(COMMON_WORDS)]) for _ in range(count)
        )
        return " ".join(
            word + rng.choice(",,,;") * (rng.random() < 0.1) for word in words
        )

    def random_digits(*formats: str) -> str:
        return re.sub("9", lambda _: str(rng.randrange(10)), rng.choice(formats))

    given_name, surname, place = (random_word().title() for _ in range(3))
    street_types = ("Street", "St.", "Avenue", "Road", "Lane", "Drive")
    generators = {
        "person": lambda: f"{rng.choice([given_name, rng.choice(GIVEN_NAMES)])} {surname}",
        "common_person": lambda: f"{rng.choice(GIVEN_NAMES)} {surname}",
        "bystander": lambda: f"{rng.choice(GIVEN_NAMES)} {random_word().title()}",
        "surname": lambda: surname,
        "title": lambda: rng.choice(TITLES),
        "address": lambda: (
            f"{random_digits('9', '99', '999')} {random_word().title()} {rng.choice(street_types)}"
        ),
        "local_phone": lambda: random_digits(
            "(999) 999-9999", "999-999-9999", "999.999.9999"
        ),
        "national_id": lambda: random_digits("999-99-9999"),
        "street_word": lambda: rng.choice([str.lower, str.title])(
            rng.choice(street_types)
        ),
        "sign": lambda: rng.choice(
            ["!", "?", "*", "#", "%", "&", "$", ")", '"', " |", " -"]
        ),
        "stutter": lambda: " ".join(
            [rng.choice([random_word(), *COMMON_WORDS[:5]]).title()] * 7
        ),
        "place": lambda: place,
        "thing": lambda: random_word().title(),
        "number": lambda: random_digits(
            "9", "99", "999", "9.9", "9,999", "9" * rng.randint(4, 18)
        ),
        "year": lambda: random_digits("2099"),
        "date": lambda: random_digits("2099-09-19", "19/09/2099", "2099-2099"),
        "words": random_phrase,
        "prose": lambda: random_phrase().rstrip(",;") + ".",
    }
    sentences = ["{thing} {prose}", *rng.sample(HARD_NEGATIVE_TEMPLATES, 2)]
    sentences += [
        rng.choice(COMMON_WORDS).title() + rng.choice([" {prose}", "."]),
        random_phrase().upper(),
    ]
    subjects = ["{place}"] * rng.choice((0, 1, 2, 2, 3, 6)) + ["{thing}"] * 2
    if rng.random() < 0.8:
        sentences += [rng.choice(INTRO_TEMPLATES), rng.choice(DETAIL_TEMPLATES)]
        subjects += ["{surname}"] * rng.choice((0, 1, 1, 2)) + ["{bystander}"]
    templates = (
        "%s {prose}",
        "%s.",
        "{words} %s {prose}",
        "{words} %s, {prose}",
        "{words} %s.",
    )
    templates += ("{thing} %s {prose}",)
    sentences += [rng.choice(templates) % subject for subject in subjects]
    rng.shuffle(sentences)

    text, spans = "", []
    for i, part in enumerate(re.split(r"\{(\w+)\}", " ".join(sentences))):
        value = generators[part]() if i % 2 else part
        if text[-2:] in ("", ". "):
            value = value[:1].upper() + value[1:]
        if i % 2 and part in _PLACEHOLDER_LABELS:
            spans.append((_PLACEHOLDER_LABELS[part], len(text), len(text) + len(value)))
        text += value
    return text, spans


def generate_training_examples(
    n_texts: int = 600, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate texts with ``name``, ``address``, ``local_phone`` and ``national_id`` spans."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(n_texts)]
